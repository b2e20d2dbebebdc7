-- Each employee-day's effective plan beside its daily attendance record.
WITH ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY schedule_id DESC) AS rn FROM schedules s),
plan AS (
  SELECT n.employee_id, n.work_date,
         CASE WHEN coalesce(n.planned_start, t.start_time) IS NOT NULL THEN
           lpad(CAST(coalesce(n.planned_start, t.start_time) // 3600 AS VARCHAR), 2, '0') || ':' ||
           lpad(CAST((coalesce(n.planned_start, t.start_time) % 3600) // 60 AS VARCHAR), 2, '0') END AS plan_start,
         CASE WHEN coalesce(n.planned_end, t.end_time) IS NOT NULL THEN
           lpad(CAST(coalesce(n.planned_end, t.end_time) // 3600 AS VARCHAR), 2, '0') || ':' ||
           lpad(CAST((coalesce(n.planned_end, t.end_time) % 3600) // 60 AS VARCHAR), 2, '0') END AS plan_end,
         n.status
  FROM ranked n LEFT JOIN shifts t ON n.shift_id = t.shift_id WHERE n.rn = 1),
att AS (
  SELECT employee_id, work_date, strftime(check_in, '%H:%M') AS check_in, strftime(check_out, '%H:%M') AS check_out, status
  FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY attendance_id) AS rn FROM attendance)
  WHERE rn = 1),
sheet AS (
  SELECT coalesce(p.employee_id, a.employee_id) AS employee_id, coalesce(p.work_date, a.work_date) AS work_date,
         p.employee_id IS NOT NULL AS has_plan, p.plan_start, p.plan_end, p.status AS plan_status,
         a.employee_id IS NOT NULL AS has_attendance, a.check_in, a.check_out, a.status AS attendance_status
  FROM plan p FULL OUTER JOIN att a ON p.employee_id = a.employee_id AND p.work_date = a.work_date)
SELECT * FROM sheet
