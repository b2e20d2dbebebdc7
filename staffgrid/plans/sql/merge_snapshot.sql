-- Schedules upserted with the latest after row per key of inserts and updates.
WITH inc AS (SELECT seq, after FROM schedule_changes
             WHERE op IN ('insert', 'update') AND after.schedule_id IS NOT NULL),
     latest AS (SELECT after FROM inc WHERE seq IN (SELECT max(seq) FROM inc GROUP BY after.schedule_id))
SELECT * FROM schedules WHERE schedule_id NOT IN (SELECT after.schedule_id FROM latest)
UNION ALL
SELECT after.schedule_id, after.employee_id, after.work_date, after.shift_id, after.planned_start,
       after.planned_end, after.status FROM latest
