-- Recognized income by month, registrar and package with a year-to-date
-- running total ordered by month, registrar and package (null first).
WITH periods AS (
    SELECT CAST(year(recognition_month) AS INTEGER) AS year,
           CAST(month(recognition_month) AS INTEGER) AS month,
           registrar_id, package_name,
           count(*) AS entry_count,
           CAST(sum(monthly_amount) AS DECIMAL(28, 2)) AS recognized_amount
    FROM revenue_schedules
    WHERE is_recognized
    GROUP BY ALL
)
SELECT strftime(make_date(year, month, 1), '%Y-%m') AS period, year, month, registrar_id,
       package_name, entry_count, recognized_amount,
       CAST(sum(recognized_amount) OVER (
           PARTITION BY year
           ORDER BY month, registrar_id, package_name ASC NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28, 2)) AS cumulative_ytd
FROM periods
