-- Schedules after applying each key's first update whose original still matches.
WITH upd AS (SELECT seq, before, after, before.schedule_id AS k FROM schedule_changes WHERE op = 'update'),
     first AS (SELECT * FROM upd WHERE seq IN (SELECT min(seq) FROM upd GROUP BY k)),
     applied AS (
       SELECT f.k, f.after FROM first f JOIN schedules s ON s.schedule_id = f.k
       WHERE s.schedule_id IS NOT DISTINCT FROM f.before.schedule_id
         AND s.employee_id IS NOT DISTINCT FROM f.before.employee_id
         AND s.work_date IS NOT DISTINCT FROM f.before.work_date
         AND s.shift_id IS NOT DISTINCT FROM f.before.shift_id
         AND s.planned_start IS NOT DISTINCT FROM f.before.planned_start
         AND s.planned_end IS NOT DISTINCT FROM f.before.planned_end
         AND s.status IS NOT DISTINCT FROM f.before.status)
SELECT s.schedule_id,
       CASE WHEN a.k IS NULL THEN s.employee_id ELSE a.after.employee_id END AS employee_id,
       CASE WHEN a.k IS NULL THEN s.work_date ELSE a.after.work_date END AS work_date,
       CASE WHEN a.k IS NULL THEN s.shift_id ELSE a.after.shift_id END AS shift_id,
       CASE WHEN a.k IS NULL THEN s.planned_start ELSE a.after.planned_start END AS planned_start,
       CASE WHEN a.k IS NULL THEN s.planned_end ELSE a.after.planned_end END AS planned_end,
       CASE WHEN a.k IS NULL THEN s.status ELSE a.after.status END AS status
FROM schedules s LEFT JOIN applied a ON a.k = s.schedule_id
