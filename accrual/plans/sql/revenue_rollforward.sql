-- Monthly roll-forward by brute force: the closing balance of a month sums the
-- rows created before its end and recognized after it.
WITH bounds AS (
    SELECT date_trunc('month', min(created_at)) AS first_m,
           greatest(date_trunc('month', max(created_at)), date_trunc('month', max(recognition_month))) AS last_m
    FROM revenue_schedules
), months AS (
    SELECT CAST(m AS DATE) AS m FROM bounds, range(first_m, last_m + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
), closing AS (
    SELECT months.m,
           coalesce(sum(s.monthly_amount) FILTER (WHERE s.created_at < months.m + INTERVAL 1 MONTH
                                                 AND s.recognition_month >= months.m + INTERVAL 1 MONTH), 0) AS closing,
           coalesce(sum(s.monthly_amount) FILTER (WHERE s.created_at >= months.m
                                                 AND s.created_at < months.m + INTERVAL 1 MONTH), 0) AS added
    FROM months, revenue_schedules s GROUP BY months.m
), rolled AS (
    SELECT m, coalesce(lag(closing) OVER (ORDER BY m), 0) AS opening, added, closing FROM closing
)
SELECT strftime(m, '%Y-%m') AS period, CAST(opening AS DECIMAL(28, 2)) AS opening,
       CAST(added AS DECIMAL(28, 2)) AS added,
       CAST(opening + added - closing AS DECIMAL(28, 2)) AS released,
       CAST(closing AS DECIMAL(28, 2)) AS closing
FROM rolled
