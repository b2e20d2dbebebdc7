-- The account each sign-in attempt opens: the highest id holding its login key.
WITH a AS (
  SELECT seq, substring(regexp_replace(login, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), 1, 50) AS typed
  FROM login_attempts),
k AS (SELECT seq, CASE WHEN length(typed) > 0 THEN regexp_replace(lower(typed), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') END AS login_key FROM a),
w AS (SELECT * FROM (
        SELECT *, regexp_replace(lower(login), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS login_key,
               row_number() OVER (PARTITION BY regexp_replace(lower(login), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') ORDER BY employee_id DESC) AS rn
        FROM employees) WHERE rn = 1)
SELECT k.seq, w.employee_id, w.full_name, w.role,
       CASE WHEN w.employee_id IS NOT NULL THEN coalesce(lower(w.role) = 'admin', false) END AS is_admin
FROM k LEFT JOIN w ON w.login_key = k.login_key
