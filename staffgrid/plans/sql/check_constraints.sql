-- Duplicate keys, nulls in required columns and over-long text of the six core tables.
SELECT DISTINCT table_name, row_id, column_name, rule FROM (
  SELECT 'departments' AS table_name, department_id AS row_id, 'department_id' AS column_name, 'duplicate_key' AS rule
    FROM departments GROUP BY department_id HAVING count(*) > 1
  UNION ALL SELECT 'departments', department_id, 'department_id', 'null_required' FROM departments WHERE department_id IS NULL
  UNION ALL SELECT 'departments', department_id, 'name', 'null_required' FROM departments WHERE name IS NULL
  UNION ALL SELECT 'departments', department_id, 'name', 'too_long' FROM departments WHERE length(name) > 100
  UNION ALL SELECT 'employees', employee_id, 'employee_id', 'duplicate_key' FROM employees GROUP BY employee_id HAVING count(*) > 1
  UNION ALL SELECT 'employees', employee_id, 'employee_id', 'null_required' FROM employees WHERE employee_id IS NULL
  UNION ALL SELECT 'employees', employee_id, 'login', 'null_required' FROM employees WHERE login IS NULL
  UNION ALL SELECT 'employees', employee_id, 'password_hash', 'null_required' FROM employees WHERE password_hash IS NULL
  UNION ALL SELECT 'employees', employee_id, 'full_name', 'null_required' FROM employees WHERE full_name IS NULL
  UNION ALL SELECT 'employees', employee_id, 'role', 'null_required' FROM employees WHERE role IS NULL
  UNION ALL SELECT 'employees', employee_id, 'login', 'too_long' FROM employees WHERE length(login) > 50
  UNION ALL SELECT 'employees', employee_id, 'password_hash', 'too_long' FROM employees WHERE length(password_hash) > 200
  UNION ALL SELECT 'employees', employee_id, 'full_name', 'too_long' FROM employees WHERE length(full_name) > 150
  UNION ALL SELECT 'employees', employee_id, 'role', 'too_long' FROM employees WHERE length(role) > 20
  UNION ALL SELECT 'shifts', shift_id, 'shift_id', 'duplicate_key' FROM shifts GROUP BY shift_id HAVING count(*) > 1
  UNION ALL SELECT 'shifts', shift_id, 'shift_id', 'null_required' FROM shifts WHERE shift_id IS NULL
  UNION ALL SELECT 'shifts', shift_id, 'name', 'null_required' FROM shifts WHERE name IS NULL
  UNION ALL SELECT 'shifts', shift_id, 'start_time', 'null_required' FROM shifts WHERE start_time IS NULL
  UNION ALL SELECT 'shifts', shift_id, 'end_time', 'null_required' FROM shifts WHERE end_time IS NULL
  UNION ALL SELECT 'shifts', shift_id, 'break_minutes', 'null_required' FROM shifts WHERE break_minutes IS NULL
  UNION ALL SELECT 'shifts', shift_id, 'name', 'too_long' FROM shifts WHERE length(name) > 100
  UNION ALL SELECT 'schedules', schedule_id, 'schedule_id', 'duplicate_key' FROM schedules GROUP BY schedule_id HAVING count(*) > 1
  UNION ALL SELECT 'schedules', schedule_id, 'schedule_id', 'null_required' FROM schedules WHERE schedule_id IS NULL
  UNION ALL SELECT 'schedules', schedule_id, 'employee_id', 'null_required' FROM schedules WHERE employee_id IS NULL
  UNION ALL SELECT 'schedules', schedule_id, 'work_date', 'null_required' FROM schedules WHERE work_date IS NULL
  UNION ALL SELECT 'schedules', schedule_id, 'status', 'null_required' FROM schedules WHERE status IS NULL
  UNION ALL SELECT 'schedules', schedule_id, 'status', 'too_long' FROM schedules WHERE length(status) > 20
  UNION ALL SELECT 'attendance', attendance_id, 'attendance_id', 'duplicate_key' FROM attendance GROUP BY attendance_id HAVING count(*) > 1
  UNION ALL SELECT 'attendance', attendance_id, 'attendance_id', 'null_required' FROM attendance WHERE attendance_id IS NULL
  UNION ALL SELECT 'attendance', attendance_id, 'employee_id', 'null_required' FROM attendance WHERE employee_id IS NULL
  UNION ALL SELECT 'attendance', attendance_id, 'work_date', 'null_required' FROM attendance WHERE work_date IS NULL
  UNION ALL SELECT 'attendance', attendance_id, 'status', 'null_required' FROM attendance WHERE status IS NULL
  UNION ALL SELECT 'attendance', attendance_id, 'status', 'too_long' FROM attendance WHERE length(status) > 20
  UNION ALL SELECT 'leaves', leave_id, 'leave_id', 'duplicate_key' FROM leaves GROUP BY leave_id HAVING count(*) > 1
  UNION ALL SELECT 'leaves', leave_id, 'leave_id', 'null_required' FROM leaves WHERE leave_id IS NULL
  UNION ALL SELECT 'leaves', leave_id, 'employee_id', 'null_required' FROM leaves WHERE employee_id IS NULL
  UNION ALL SELECT 'leaves', leave_id, 'type', 'null_required' FROM leaves WHERE type IS NULL
  UNION ALL SELECT 'leaves', leave_id, 'status', 'null_required' FROM leaves WHERE status IS NULL
  UNION ALL SELECT 'leaves', leave_id, 'start_date', 'null_required' FROM leaves WHERE start_date IS NULL
  UNION ALL SELECT 'leaves', leave_id, 'end_date', 'null_required' FROM leaves WHERE end_date IS NULL
  UNION ALL SELECT 'leaves', leave_id, 'type', 'too_long' FROM leaves WHERE length(type) > 20
  UNION ALL SELECT 'leaves', leave_id, 'status', 'too_long' FROM leaves WHERE length(status) > 20
  UNION ALL SELECT 'leaves', leave_id, 'reason', 'too_long' FROM leaves WHERE length(reason) > 200
) v
