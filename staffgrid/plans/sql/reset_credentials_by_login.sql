-- Employees after the latest credential reset per login key, every holder included.
WITH r AS (SELECT seq, password_hash, regexp_replace(lower(login), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS k
           FROM admin_actions WHERE action = 'reset_by_login'),
w AS (SELECT * FROM r WHERE seq IN (SELECT max(seq) FROM r GROUP BY k))
SELECT e.employee_id, e.login, CASE WHEN w.seq IS NOT NULL THEN w.password_hash ELSE e.password_hash END AS password_hash,
       e.full_name, e.role, e.department_id
FROM employees e LEFT JOIN w ON w.k = regexp_replace(lower(e.login), '[\t\n\x0B\f\r\x{85}\pZ]+$', '')
