-- Rows of the employee directory.
SELECT count(*) AS n FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id
