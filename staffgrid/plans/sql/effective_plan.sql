-- Newest schedule row per employee-day, times falling back to the shift template, as HH:mm.
WITH ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY schedule_id DESC) AS rn
  FROM schedules s
), newest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT n.employee_id, n.work_date,
       CASE WHEN coalesce(n.planned_start, t.start_time) IS NOT NULL THEN
         lpad(CAST(coalesce(n.planned_start, t.start_time) // 3600 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST((coalesce(n.planned_start, t.start_time) % 3600) // 60 AS VARCHAR), 2, '0') END AS plan_start,
       CASE WHEN coalesce(n.planned_end, t.end_time) IS NOT NULL THEN
         lpad(CAST(coalesce(n.planned_end, t.end_time) // 3600 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST((coalesce(n.planned_end, t.end_time) % 3600) // 60 AS VARCHAR), 2, '0') END AS plan_end,
       n.status
FROM newest n LEFT JOIN shifts t ON n.shift_id = t.shift_id
