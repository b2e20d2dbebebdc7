-- Each existing employee's daily attendance records from 2024-03-09 to 2024-03-15.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY attendance_id) AS rn
           FROM attendance WHERE work_date BETWEEN DATE '2024-03-09' AND DATE '2024-03-15')
SELECT r.employee_id, e.full_name, r.work_date, strftime(r.check_in, '%H:%M') AS check_in,
       strftime(r.check_out, '%H:%M') AS check_out, r.status
FROM r JOIN employees e ON e.employee_id = r.employee_id
WHERE r.rn = 1
