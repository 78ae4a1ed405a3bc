-- Recognized income per month: what was recognized by the month's end, and
-- what was added to it later.
WITH judged AS (
    SELECT *, strftime(recognition_month, '%Y-%m') AS period,
           recognized_at IS NULL
           OR recognized_at >= date_trunc('month', recognition_month) + INTERVAL 1 MONTH AS late
    FROM revenue_schedules WHERE is_recognized
)
SELECT period,
       coalesce(sum(monthly_amount) FILTER (NOT late), 0) AS reported_amount,
       coalesce(sum(monthly_amount) FILTER (late), 0) AS late_amount,
       coalesce(sum(monthly_amount), 0) AS current_amount,
       count(DISTINCT transaction_id) FILTER (late) AS late_transactions,
       max(recognized_at) FILTER (late) AS last_change
FROM judged GROUP BY period
