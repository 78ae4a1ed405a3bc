-- Scheduled revenue due by 2026-06-15 and still deferred after it, per registrar.
WITH per AS (
    SELECT registrar_id,
           CAST(coalesce(sum(monthly_amount) FILTER (WHERE recognition_month <= DATE '2026-06-15'), 0) AS DECIMAL(28, 2)) AS due_amount,
           CAST(coalesce(sum(monthly_amount) FILTER (WHERE recognition_month > DATE '2026-06-15'), 0) AS DECIMAL(28, 2)) AS deferred_amount,
           count(*) FILTER (WHERE recognition_month > DATE '2026-06-15') AS deferred_months,
           count(DISTINCT transaction_id) FILTER (WHERE recognition_month > DATE '2026-06-15') AS open_transactions
    FROM revenue_schedules GROUP BY registrar_id
)
SELECT p.registrar_id, m.registrar_name, due_amount, deferred_amount, deferred_months, open_transactions
FROM per p LEFT JOIN registrar_mappings m ON m.registrar_id = p.registrar_id
