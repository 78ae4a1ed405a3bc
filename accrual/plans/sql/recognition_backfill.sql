-- Nightly runs from 2026-04-01 to 2026-06-30, by brute force: every
-- unrecognized row is recognized on the first night it is due.
WITH nights AS (
    SELECT CAST(d AS DATE) AS night FROM range(DATE '2026-04-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)
), firsts AS (
    SELECT s.rowid AS r, any_value(s.monthly_amount) AS monthly_amount, min(n.night) AS night
    FROM (SELECT row_number() OVER () AS rowid, * FROM revenue_schedules WHERE NOT is_recognized) s
    JOIN nights n ON s.recognition_month <= n.night
    GROUP BY s.rowid
)
SELECT night AS run_date, count(*) AS recognized_rows,
       CAST(sum(monthly_amount) AS DECIMAL(28, 2)) AS recognized_amount
FROM firsts GROUP BY night
