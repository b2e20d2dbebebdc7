-- Lowest-id attendance record per employee-day, clock times as HH:mm.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY attendance_id) AS rn FROM attendance)
SELECT employee_id, work_date, strftime(check_in, '%H:%M') AS check_in, strftime(check_out, '%H:%M') AS check_out, status
FROM r WHERE rn = 1
