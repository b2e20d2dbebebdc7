-- Schedules plus the newest plan of each of the last 28 dates, 28 days later, where that date is free.
WITH newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY schedule_id DESC) AS rn
                               FROM schedules WHERE work_date BETWEEN DATE '2024-04-03' AND DATE '2024-04-30') WHERE rn = 1)
SELECT schedule_id, employee_id, work_date, shift_id, planned_start, planned_end, status FROM schedules
UNION ALL
SELECT (SELECT max(schedule_id) - min(schedule_id) + 1 FROM schedules) + schedule_id, employee_id, work_date + 28, shift_id, planned_start, planned_end, status
FROM newest n
WHERE employee_id IN (SELECT employee_id FROM employees)
  AND NOT EXISTS (SELECT 1 FROM schedules s WHERE s.employee_id = n.employee_id AND s.work_date = n.work_date + 28)
  AND NOT EXISTS (SELECT 1 FROM leaves l WHERE l.employee_id = n.employee_id AND l.status = 'Approved' AND n.work_date + 28 BETWEEN l.start_date AND l.end_date)
