-- Failed sign-ins per client address and UTC day.
WITH typed AS (
    SELECT *, lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS e
    FROM login_attempts
), active AS (
    SELECT lower(email) AS e, min(id) AS user_id FROM app_users WHERE is_active GROUP BY 1
), failed AS (
    SELECT t.* FROM typed t LEFT JOIN active a ON a.e = t.e
    WHERE a.user_id IS NULL OR NOT t.password_ok
)
SELECT ip_address, CAST(ts AS DATE) AS day, count(*) AS failed_attempts,
       count(DISTINCT e) AS distinct_emails, min(ts) AS first_failure, max(ts) AS last_failure
FROM failed GROUP BY 1, 2
