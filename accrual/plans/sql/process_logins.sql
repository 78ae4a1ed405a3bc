-- One audit event per sign-in attempt.
WITH typed AS (
    SELECT *, lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS e
    FROM login_attempts
), active AS (
    SELECT lower(email) AS e, min(id) AS user_id FROM app_users WHERE is_active GROUP BY 1
), c AS (
    SELECT t.*, a.user_id,
           CASE WHEN a.user_id IS NULL THEN 'unknown_or_inactive' WHEN NOT t.password_ok THEN 'bad_password'
                ELSE 'success' END AS outcome
    FROM typed t LEFT JOIN active a ON a.e = t.e
)
SELECT attempt_id,
       CASE WHEN outcome = 'success' THEN 'USER_LOGIN' ELSE 'USER_LOGIN_FAILED' END AS event_type,
       CASE WHEN outcome = 'success' THEN 'user' END AS entity_type,
       CASE WHEN outcome = 'success' THEN CAST(user_id AS VARCHAR) END AS entity_id,
       CASE WHEN outcome = 'success' THEN 'User logged in: ' || e
            WHEN outcome = 'bad_password' THEN 'Invalid password for: ' || e
            ELSE 'Failed login attempt for: ' || e END AS description,
       CAST(NULL AS VARCHAR) AS metadata,
       CASE WHEN outcome = 'success' THEN e ELSE 'system' END AS performed_by,
       ip_address, ts AS created_at
FROM c
