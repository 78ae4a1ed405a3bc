-- Each user's last login after the logged successful sign-ins.
WITH typed AS (
    SELECT *, lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS normalized_email
    FROM login_attempts
), latest AS (
    SELECT u.id, max(t.ts) AS ts FROM typed t JOIN app_users u
        ON lower(u.email) = t.normalized_email AND u.is_active
    WHERE t.password_ok GROUP BY u.id
)
SELECT u.id, u.email,
       CASE WHEN l.ts IS NULL THEN u.last_login WHEN u.last_login IS NULL THEN l.ts
            ELSE greatest(u.last_login, l.ts) END AS last_login
FROM app_users u LEFT JOIN latest l ON l.id = u.id
