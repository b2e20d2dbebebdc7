-- Employees and admins per department id, null and dangling ids included.
SELECT e.department_id, coalesce(max(d.name), '') AS department, count(*) AS n_employees,
       count(*) FILTER (WHERE lower(e.role) = 'admin') AS n_admins
FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id
GROUP BY e.department_id
