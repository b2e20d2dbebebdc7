-- Approval queue size and earliest start per department id.
SELECT e.department_id, coalesce(max(d.name), '') AS department, count(*) AS n_pending, min(l.start_date) AS first_start
FROM leaves l JOIN employees e ON e.employee_id = l.employee_id
LEFT JOIN departments d ON d.department_id = e.department_id
WHERE l.status = 'Pending'
GROUP BY e.department_id
