-- Registrars sending top-ups without an active mapping.
WITH unmapped AS (
    SELECT * FROM billing_txns t
    WHERE NOT EXISTS (SELECT 1 FROM registrar_mappings m
                      WHERE m.registrar_id = t.registrar_id AND m.is_active)
), names AS (
    SELECT registrar_id, registrar_name,
           row_number() OVER (PARTITION BY registrar_id ORDER BY count(*) DESC, registrar_name) AS r
    FROM unmapped GROUP BY registrar_id, registrar_name
)
SELECT u.registrar_id,
       CASE WHEN EXISTS (SELECT 1 FROM registrar_mappings m
                         WHERE m.registrar_id = u.registrar_id AND NOT m.is_active)
            THEN 'inactive' ELSE 'none' END AS mapping_state,
       n.registrar_name, count(*) AS txn_count,
       count(*) FILTER (WHERE sync_status <> 'posted') AS waiting_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS gross_amount, max(top_up_date) AS last_top_up
FROM unmapped u JOIN names n ON n.registrar_id = u.registrar_id AND n.r = 1
GROUP BY u.registrar_id, n.registrar_name
