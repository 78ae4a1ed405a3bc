-- Outcome of each sign-in attempt, matching trimmed lower-cased emails.
WITH typed AS (
    SELECT *, lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS normalized_email
    FROM login_attempts
), active AS (
    SELECT lower(email) AS e, min(id) AS user_id FROM app_users WHERE is_active GROUP BY 1
)
SELECT t.attempt_id, t.ts, t.normalized_email, a.user_id,
       CASE WHEN a.user_id IS NULL THEN 'unknown_or_inactive' WHEN NOT t.password_ok THEN 'bad_password'
            ELSE 'success' END AS outcome
FROM typed t LEFT JOIN active a ON a.e = t.normalized_email
