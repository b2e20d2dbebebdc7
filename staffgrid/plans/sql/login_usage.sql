-- Stored accounts holding each registration's login key.
WITH a AS (
  SELECT seq, substring(regexp_replace(login, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), 1, 50) AS typed
  FROM registrations),
k AS (SELECT seq, CASE WHEN length(typed) > 0 THEN regexp_replace(lower(typed), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') END AS login_key FROM a),
held AS (SELECT regexp_replace(lower(login), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS login_key, count(*) AS n FROM employees GROUP BY 1)
SELECT k.seq, coalesce(held.n, 0) AS n_accounts, coalesce(held.n, 0) > 0 AS taken
FROM k LEFT JOIN held ON held.login_key = k.login_key
