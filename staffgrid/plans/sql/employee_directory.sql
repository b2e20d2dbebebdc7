-- Every employee with its department's name ('' when none matches), by id.
SELECT e.employee_id, e.login, e.full_name, e.role, coalesce(d.name, '') AS department
FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id
ORDER BY e.employee_id
