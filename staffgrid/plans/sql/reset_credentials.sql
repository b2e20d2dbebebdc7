-- Employees after the latest valid credential reset per non-admin account.
WITH r AS (SELECT a.* FROM admin_actions a JOIN employees e ON e.employee_id = a.employee_id
           WHERE a.action = 'reset_credential' AND lower(e.role) <> 'admin'),
w AS (SELECT * FROM r WHERE seq IN (SELECT max(seq) FROM r GROUP BY employee_id))
SELECT e.employee_id, e.login, CASE WHEN w.seq IS NOT NULL THEN w.password_hash ELSE e.password_hash END AS password_hash,
       e.full_name, e.role, e.department_id
FROM employees e LEFT JOIN w ON w.employee_id = e.employee_id
