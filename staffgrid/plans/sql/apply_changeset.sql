-- All schedule changes applied, or the input unchanged when any conflicts or a written row breaks a rule.
WITH ins AS (SELECT * FROM schedule_changes WHERE op = 'insert'),
     h AS (SELECT coalesce(max(schedule_id), 0) AS h FROM schedules),
     m AS (SELECT min(seq) AS m FROM ins),
     ud AS (SELECT seq, op, before, after, before.schedule_id AS k FROM schedule_changes WHERE op IN ('update', 'delete')),
     tried AS (SELECT * FROM ud WHERE seq IN (SELECT min(seq) FROM ud GROUP BY k)),
     ok AS (
       SELECT t.* FROM tried t JOIN schedules s ON s.schedule_id = t.k
       WHERE s.employee_id IS NOT DISTINCT FROM t.before.employee_id
         AND s.work_date IS NOT DISTINCT FROM t.before.work_date
         AND s.shift_id IS NOT DISTINCT FROM t.before.shift_id
         AND s.planned_start IS NOT DISTINCT FROM t.before.planned_start
         AND s.planned_end IS NOT DISTINCT FROM t.before.planned_end
         AND s.status IS NOT DISTINCT FROM t.before.status),
     n_conflict AS (SELECT (SELECT count(*) FROM ud) - (SELECT count(*) FROM ok) AS n),
     changed AS (
       SELECT s.schedule_id,
              CASE WHEN o.k IS NULL THEN s.employee_id ELSE o.after.employee_id END AS employee_id,
              CASE WHEN o.k IS NULL THEN s.work_date ELSE o.after.work_date END AS work_date,
              CASE WHEN o.k IS NULL THEN s.shift_id ELSE o.after.shift_id END AS shift_id,
              CASE WHEN o.k IS NULL THEN s.planned_start ELSE o.after.planned_start END AS planned_start,
              CASE WHEN o.k IS NULL THEN s.planned_end ELSE o.after.planned_end END AS planned_end,
              CASE WHEN o.k IS NULL THEN s.status ELSE o.after.status END AS status
       FROM schedules s LEFT JOIN (SELECT * FROM ok WHERE op = 'update') o ON o.k = s.schedule_id
       WHERE s.schedule_id NOT IN (SELECT k FROM ok WHERE op = 'delete')
       UNION ALL
       SELECT h.h + 1 + ins.seq - m.m, ins.after.employee_id, ins.after.work_date, ins.after.shift_id,
              ins.after.planned_start, ins.after.planned_end, ins.after.status
       FROM ins, h, m),
     written AS (SELECT * FROM changed WHERE schedule_id IN (SELECT k FROM ok WHERE op = 'update')
                 OR schedule_id IN (SELECT h.h + 1 + ins.seq - m.m FROM ins, h, m)),
     broken AS (
       SELECT count(*) AS n FROM written
       WHERE schedule_id IS NULL OR employee_id IS NULL OR work_date IS NULL OR status IS NULL
          OR length(status) > 20
          OR schedule_id IN (SELECT schedule_id FROM changed GROUP BY schedule_id HAVING count(*) > 1)),
     commit AS (SELECT (SELECT n FROM n_conflict) = 0 AND (SELECT n FROM broken) = 0 AS c)
SELECT * FROM changed WHERE (SELECT c FROM commit)
UNION ALL
SELECT * FROM schedules WHERE NOT (SELECT c FROM commit)
