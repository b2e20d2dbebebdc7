-- Employees after the latest valid role change per account.
WITH r AS (SELECT a.* FROM admin_actions a JOIN employees e ON e.employee_id = a.employee_id
           WHERE a.action = 'set_role' AND a.role IN ('Admin', 'Manager', 'Employee') AND a.employee_id <> a.actor_id),
w AS (SELECT * FROM r WHERE seq IN (SELECT max(seq) FROM r GROUP BY employee_id))
SELECT e.employee_id, e.login, e.password_hash, e.full_name, coalesce(w.role, e.role) AS role, e.department_id
FROM employees e LEFT JOIN w ON w.employee_id = e.employee_id
