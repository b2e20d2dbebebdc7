-- Attendance written and read back: the same multiset of rows.
SELECT attendance_id, employee_id, work_date, check_in, check_out, status FROM attendance
