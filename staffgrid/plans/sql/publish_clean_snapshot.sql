-- Whether each row of the six core tables is published, repaired or quarantined, and why.
WITH departments_fate AS (SELECT DISTINCT 'departments' AS table_name, department_id AS row_id,
       CASE WHEN department_id IS NULL OR name IS NULL THEN 'null_required' END AS reason,
       coalesce(length(name) > 100, false) AS changed FROM departments),
shifts_fate AS (SELECT DISTINCT 'shifts' AS table_name, shift_id AS row_id,
       CASE WHEN shift_id IS NULL OR name IS NULL OR start_time IS NULL OR end_time IS NULL OR break_minutes IS NULL THEN 'null_required' END AS reason,
       coalesce(length(name) > 100, false) AS changed FROM shifts),
employees_fate AS (SELECT DISTINCT 'employees' AS table_name, employee_id AS row_id,
       CASE WHEN employee_id IS NULL OR login IS NULL OR password_hash IS NULL OR full_name IS NULL OR role IS NULL THEN 'null_required' END AS reason,
       coalesce(length(login) > 50 OR length(password_hash) > 200 OR length(full_name) > 150 OR length(role) > 20 OR department_id NOT IN (SELECT row_id FROM departments_fate WHERE reason IS NULL), false) AS changed FROM employees),
schedules_fate AS (SELECT DISTINCT 'schedules' AS table_name, schedule_id AS row_id,
       CASE WHEN schedule_id IS NULL OR employee_id IS NULL OR work_date IS NULL OR status IS NULL THEN 'null_required' WHEN employee_id NOT IN (SELECT row_id FROM employees_fate WHERE reason IS NULL) THEN 'unknown_employee' END AS reason,
       coalesce(length(status) > 20 OR shift_id NOT IN (SELECT row_id FROM shifts_fate WHERE reason IS NULL), false) AS changed FROM schedules),
attendance_fate AS (SELECT DISTINCT 'attendance' AS table_name, attendance_id AS row_id,
       CASE WHEN attendance_id IS NULL OR employee_id IS NULL OR work_date IS NULL OR status IS NULL THEN 'null_required' WHEN employee_id NOT IN (SELECT row_id FROM employees_fate WHERE reason IS NULL) THEN 'unknown_employee' END AS reason,
       coalesce(length(status) > 20, false) AS changed FROM attendance),
leaves_fate AS (SELECT DISTINCT 'leaves' AS table_name, leave_id AS row_id,
       CASE WHEN leave_id IS NULL OR employee_id IS NULL OR type IS NULL OR status IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'null_required' WHEN employee_id NOT IN (SELECT row_id FROM employees_fate WHERE reason IS NULL) THEN 'unknown_employee' END AS reason,
       coalesce(length(type) > 20 OR length(status) > 20 OR length(reason) > 200, false) AS changed FROM leaves)
SELECT table_name, row_id, CASE WHEN reason IS NOT NULL THEN 'quarantined' WHEN changed THEN 'repaired' ELSE 'published' END AS fate, reason
FROM (SELECT * FROM departments_fate UNION ALL SELECT * FROM shifts_fate UNION ALL SELECT * FROM employees_fate UNION ALL SELECT * FROM schedules_fate UNION ALL SELECT * FROM attendance_fate UNION ALL SELECT * FROM leaves_fate)
