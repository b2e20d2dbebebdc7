-- Size of the approval queue.
SELECT count(*) AS n FROM leaves l JOIN employees e ON e.employee_id = l.employee_id WHERE l.status = 'Pending'
