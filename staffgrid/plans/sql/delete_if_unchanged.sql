-- Schedules without the rows whose key's first delete still matches the original.
WITH del AS (SELECT seq, before, before.schedule_id AS k FROM schedule_changes WHERE op = 'delete'),
     first AS (SELECT * FROM del WHERE seq IN (SELECT min(seq) FROM del GROUP BY k)),
     applied AS (
       SELECT f.k FROM first f JOIN schedules s ON s.schedule_id = f.k
       WHERE s.employee_id IS NOT DISTINCT FROM f.before.employee_id
         AND s.work_date IS NOT DISTINCT FROM f.before.work_date
         AND s.shift_id IS NOT DISTINCT FROM f.before.shift_id
         AND s.planned_start IS NOT DISTINCT FROM f.before.planned_start
         AND s.planned_end IS NOT DISTINCT FROM f.before.planned_end
         AND s.status IS NOT DISTINCT FROM f.before.status)
SELECT * FROM schedules WHERE schedule_id NOT IN (SELECT k FROM applied)
