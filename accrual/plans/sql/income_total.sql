-- Recognized income of calendar year 2025.
SELECT 2025 AS year,
       CAST(coalesce(sum(monthly_amount), 0) AS DECIMAL(28, 2)) AS total_recognized
FROM revenue_schedules
WHERE is_recognized AND year(recognition_month) = 2025
