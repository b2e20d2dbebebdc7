-- Pending leaves of existing employees, earliest start first.
SELECT l.leave_id, e.full_name, l.type, l.start_date, l.end_date, l.reason
FROM leaves l JOIN employees e ON e.employee_id = l.employee_id
WHERE l.status = 'Pending'
ORDER BY l.start_date, l.leave_id
