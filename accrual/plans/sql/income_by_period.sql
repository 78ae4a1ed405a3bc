-- Recognized income and entry count per month, registrar and package.
SELECT strftime(recognition_month, '%Y-%m') AS period,
       CAST(year(recognition_month) AS INTEGER) AS year,
       CAST(month(recognition_month) AS INTEGER) AS month,
       registrar_id, package_name,
       count(*) AS entry_count,
       CAST(sum(monthly_amount) AS DECIMAL(28, 2)) AS recognized_amount
FROM revenue_schedules
WHERE is_recognized
GROUP BY ALL
