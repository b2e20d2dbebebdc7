-- Non-null id columns that point at no row of the referenced table.
SELECT DISTINCT * FROM (
  SELECT 'employees' AS table_name, employee_id AS row_id, 'department_id' AS column_name, department_id AS missing_id
    FROM employees e WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
  UNION ALL SELECT 'schedules', schedule_id, 'employee_id', employee_id FROM schedules
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'schedules', schedule_id, 'shift_id', shift_id FROM schedules
    WHERE shift_id IS NOT NULL AND shift_id NOT IN (SELECT shift_id FROM shifts WHERE shift_id IS NOT NULL)
  UNION ALL SELECT 'attendance', attendance_id, 'employee_id', employee_id FROM attendance
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'leaves', leave_id, 'employee_id', employee_id FROM leaves
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
) o
