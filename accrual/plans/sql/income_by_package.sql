-- Recognized income and exact distinct transactions per package, all years.
WITH totals AS (
    SELECT package_name, CAST(sum(monthly_amount) AS DECIMAL(28, 2)) AS total_recognized,
           count(DISTINCT transaction_id) AS transaction_count
    FROM revenue_schedules WHERE is_recognized GROUP BY package_name
)
SELECT row_number() OVER (ORDER BY total_recognized DESC, package_name ASC NULLS LAST) AS rank,
       coalesce(package_name, 'Unspecified') AS package_name, total_recognized, transaction_count
FROM totals
