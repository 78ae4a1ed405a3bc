-- Clock-aligned windows in which a client exceeded its route group's limit;
-- exact repeated lines count once.
WITH lines AS (SELECT DISTINCT * FROM access_log), tagged AS (
    SELECT client,
           CASE WHEN starts_with(route, '/api/webhook') THEN 'webhook'
                WHEN starts_with(route, '/api/auth') THEN 'auth' END AS route_group,
           ts
    FROM lines
), windowed AS (
    SELECT client, route_group,
           CASE route_group WHEN 'webhook' THEN time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
                ELSE time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') END AS window_start,
           CASE route_group WHEN 'webhook' THEN 200 ELSE 20 END AS "limit",
           CASE route_group WHEN 'webhook' THEN INTERVAL 1 MINUTE ELSE INTERVAL 15 MINUTE END AS len
    FROM tagged WHERE route_group IS NOT NULL
)
SELECT client, route_group, window_start, window_start + any_value(len) AS window_end,
       count(*) AS request_count, CAST(any_value("limit") AS INTEGER) AS "limit"
FROM windowed GROUP BY client, route_group, window_start
HAVING count(*) > any_value("limit")
