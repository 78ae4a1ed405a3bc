-- Recognized income per registrar, largest first, with the mapped name.
WITH totals AS (
    SELECT registrar_id, CAST(sum(monthly_amount) AS DECIMAL(28, 2)) AS total_recognized
    FROM revenue_schedules WHERE is_recognized GROUP BY registrar_id
)
SELECT row_number() OVER (ORDER BY t.total_recognized DESC, t.registrar_id) AS rank,
       t.registrar_id, m.registrar_name, t.total_recognized
FROM totals t LEFT JOIN registrar_mappings m ON m.registrar_id = t.registrar_id
