-- Records with a check-in and no check-out, once per attendance id.
SELECT DISTINCT attendance_id, employee_id, work_date, check_in, status FROM attendance
WHERE check_in IS NOT NULL AND check_out IS NULL
