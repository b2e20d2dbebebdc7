-- Rows added, deleted or modified between schedules and its merge with the change records.
WITH inc AS (SELECT seq, after FROM schedule_changes
             WHERE op IN ('insert', 'update') AND after.schedule_id IS NOT NULL),
     latest AS (SELECT after FROM inc WHERE seq IN (SELECT max(seq) FROM inc GROUP BY after.schedule_id)),
     merged AS (
       SELECT * FROM schedules WHERE schedule_id NOT IN (SELECT after.schedule_id FROM latest)
       UNION ALL
       SELECT after.schedule_id, after.employee_id, after.work_date, after.shift_id, after.planned_start,
              after.planned_end, after.status FROM latest),
     b AS (SELECT schedule_id AS k, {'schedule_id': schedule_id, 'employee_id': employee_id, 'work_date': work_date,
             'shift_id': shift_id, 'planned_start': planned_start, 'planned_end': planned_end, 'status': status} AS r
           FROM schedules),
     a AS (SELECT schedule_id AS k, {'schedule_id': schedule_id, 'employee_id': employee_id, 'work_date': work_date,
             'shift_id': shift_id, 'planned_start': planned_start, 'planned_end': planned_end, 'status': status} AS r
           FROM merged)
SELECT coalesce(b.k, a.k) AS schedule_id,
       CASE WHEN b.k IS NULL THEN 'added' WHEN a.k IS NULL THEN 'deleted' ELSE 'modified' END AS change,
       b.r AS before_row, a.r AS after_row
FROM b FULL OUTER JOIN a ON b.k = a.k
WHERE b.k IS NULL OR a.k IS NULL
   OR b.r.employee_id IS DISTINCT FROM a.r.employee_id OR b.r.work_date IS DISTINCT FROM a.r.work_date
   OR b.r.shift_id IS DISTINCT FROM a.r.shift_id OR b.r.planned_start IS DISTINCT FROM a.r.planned_start
   OR b.r.planned_end IS DISTINCT FROM a.r.planned_end OR b.r.status IS DISTINCT FROM a.r.status
