-- Whole-percent share of each package in all recognized income, half up,
-- computed in integer cents: floor((200 * part + total) / (2 * total)).
WITH totals AS (
    SELECT package_name, CAST(sum(monthly_amount) AS DECIMAL(28, 2)) AS total_recognized
    FROM revenue_schedules WHERE is_recognized GROUP BY package_name
), ranked AS (
    SELECT row_number() OVER (ORDER BY total_recognized DESC, package_name ASC NULLS LAST) AS rank,
           coalesce(package_name, 'Unspecified') AS package_name, total_recognized,
           CAST(round(total_recognized * 100) AS HUGEINT) AS part,
           CAST(round(sum(total_recognized) OVER () * 100) AS HUGEINT) AS whole
    FROM totals
)
SELECT rank, package_name, total_recognized,
       CASE WHEN whole = 0 THEN NULL
            WHEN part >= 0 THEN CAST((200 * part + whole) // (2 * whole) AS INTEGER)
            ELSE CAST(-((200 * (-part) + whole) // (2 * whole)) AS INTEGER) END AS share_pct
FROM ranked
