-- Planned days, overlapping leaves and the most colleagues away for each queued leave.
WITH queue AS (SELECT l.*, e.department_id FROM leaves l JOIN employees e ON e.employee_id = l.employee_id WHERE l.status = 'Pending'),
days AS (SELECT leave_id, employee_id, department_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d FROM queue WHERE start_date <= end_date),
away AS (SELECT DISTINCT l.employee_id, e.department_id, CAST(unnest(generate_series(l.start_date, l.end_date, INTERVAL 1 DAY)) AS DATE) AS d
         FROM leaves l JOIN employees e ON e.employee_id = l.employee_id WHERE l.status = 'Approved' AND l.start_date <= l.end_date),
counted AS (SELECT leave_id, d.d, count(a.employee_id) AS n FROM days d
            LEFT JOIN away a ON a.d = d.d AND a.department_id = d.department_id AND a.employee_id <> d.employee_id GROUP BY ALL)
SELECT leave_id, employee_id,
       (SELECT count(DISTINCT d.d) FROM days d JOIN schedules s ON s.employee_id = d.employee_id AND s.work_date = d.d WHERE d.leave_id = q.leave_id),
       (SELECT count(*) FROM leaves o WHERE o.employee_id = q.employee_id AND o.leave_id <> q.leave_id AND o.status IN ('Pending', 'Approved')
          AND o.start_date <= o.end_date AND q.start_date <= q.end_date AND o.start_date <= q.end_date AND o.end_date >= q.start_date),
       coalesce((SELECT max(n) FROM counted c WHERE c.leave_id = q.leave_id), 0)
FROM queue q
