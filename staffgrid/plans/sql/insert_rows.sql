-- Stored schedules plus one row per insert record, keyed H + 1 + seq - m.
WITH ins AS (SELECT * FROM schedule_changes WHERE op = 'insert'),
     h AS (SELECT coalesce(max(schedule_id), 0) AS h FROM schedules),
     m AS (SELECT min(seq) AS m FROM ins)
SELECT schedule_id, employee_id, work_date, shift_id, planned_start, planned_end, status FROM schedules
UNION ALL
SELECT h.h + 1 + ins.seq - m.m, ins.after.employee_id, ins.after.work_date, ins.after.shift_id,
       ins.after.planned_start, ins.after.planned_end, ins.after.status
FROM ins, h, m
