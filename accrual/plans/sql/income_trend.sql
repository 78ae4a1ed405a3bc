-- Recognized income of the latest twelve months that have any, oldest first.
WITH months AS (
    SELECT date_trunc('month', recognition_month) AS m, CAST(sum(monthly_amount) AS DECIMAL(28, 2)) AS amount
    FROM revenue_schedules WHERE is_recognized GROUP BY 1
    ORDER BY m DESC LIMIT 12
)
SELECT CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS position,
       strftime(m, '%Y-%m') AS period, strftime(m, '%b %Y') AS label, amount
FROM months
