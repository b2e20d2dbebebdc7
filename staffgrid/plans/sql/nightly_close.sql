-- The day sheet after all inserts, then updates, then deletes of schedules, and all punches.
WITH inserted AS (WITH ins AS (SELECT * FROM schedule_changes WHERE op = 'insert'),
     h AS (SELECT coalesce(max(schedule_id), 0) AS h FROM schedules),
     m AS (SELECT min(seq) AS m FROM ins)
SELECT schedule_id, employee_id, work_date, shift_id, planned_start, planned_end, status FROM schedules
UNION ALL
SELECT h.h + 1 + ins.seq - m.m, ins.after.employee_id, ins.after.work_date, ins.after.shift_id,
       ins.after.planned_start, ins.after.planned_end, ins.after.status
FROM ins, h, m),
updated AS (WITH schedules AS (SELECT * FROM inserted), upd AS (SELECT seq, before, after, before.schedule_id AS k FROM schedule_changes WHERE op = 'update'),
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
FROM schedules s LEFT JOIN applied a ON a.k = s.schedule_id),
new_schedules AS (WITH schedules AS (SELECT * FROM updated), del AS (SELECT seq, before, before.schedule_id AS k FROM schedule_changes WHERE op = 'delete'),
     first AS (SELECT * FROM del WHERE seq IN (SELECT min(seq) FROM del GROUP BY k)),
     applied AS (
       SELECT f.k FROM first f JOIN schedules s ON s.schedule_id = f.k
       WHERE s.employee_id IS NOT DISTINCT FROM f.before.employee_id
         AND s.work_date IS NOT DISTINCT FROM f.before.work_date
         AND s.shift_id IS NOT DISTINCT FROM f.before.shift_id
         AND s.planned_start IS NOT DISTINCT FROM f.before.planned_start
         AND s.planned_end IS NOT DISTINCT FROM f.before.planned_end
         AND s.status IS NOT DISTINCT FROM f.before.status)
SELECT * FROM schedules WHERE schedule_id NOT IN (SELECT k FROM applied)),
new_attendance AS (WITH used AS (SELECT *, CAST(ts AS DATE) AS work_date FROM punches
              WHERE kind IN ('in', 'out') AND employee_id IS NOT NULL AND ts IS NOT NULL),
fi AS (SELECT employee_id, work_date, ts AS i_ts, seq AS i_seq FROM (
         SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY ts, seq) AS rn
         FROM used WHERE kind = 'in') WHERE rn = 1),
lo AS (SELECT employee_id, work_date, ts AS o_ts, seq AS o_seq FROM (
         SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY ts DESC, seq DESC) AS rn
         FROM used WHERE kind = 'out') WHERE rn = 1),
h AS (SELECT coalesce(max(attendance_id), 0) AS h FROM attendance),
m AS (SELECT min(seq) AS m FROM used)
SELECT a.attendance_id, a.employee_id, a.work_date,
       coalesce(a.check_in, f.i_ts) AS check_in,
       CASE WHEN o.o_ts IS NOT NULL THEN o.o_ts ELSE a.check_out END AS check_out,
       CASE WHEN f.i_ts IS NOT NULL THEN 'Present' ELSE a.status END AS status
FROM attendance a
LEFT JOIN fi f ON f.employee_id = a.employee_id AND f.work_date = a.work_date
LEFT JOIN lo o ON o.employee_id = a.employee_id AND o.work_date = a.work_date
UNION ALL
SELECT h.h + 1 + f.i_seq - m.m, f.employee_id, f.work_date, f.i_ts,
       CASE WHEN o.o_ts > f.i_ts OR (o.o_ts = f.i_ts AND o.o_seq > f.i_seq) THEN o.o_ts END,
       'Present'
FROM fi f LEFT JOIN lo o ON o.employee_id = f.employee_id AND o.work_date = f.work_date, h, m
WHERE NOT EXISTS (SELECT 1 FROM attendance a WHERE a.employee_id = f.employee_id AND a.work_date = f.work_date)),
final AS (WITH schedules AS (SELECT * FROM new_schedules), attendance AS (SELECT * FROM new_attendance), ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY schedule_id DESC) AS rn FROM schedules s),
plan AS (
  SELECT n.employee_id, n.work_date,
         CASE WHEN coalesce(n.planned_start, t.start_time) IS NOT NULL THEN
           lpad(CAST(coalesce(n.planned_start, t.start_time) // 3600 AS VARCHAR), 2, '0') || ':' ||
           lpad(CAST((coalesce(n.planned_start, t.start_time) % 3600) // 60 AS VARCHAR), 2, '0') END AS plan_start,
         CASE WHEN coalesce(n.planned_end, t.end_time) IS NOT NULL THEN
           lpad(CAST(coalesce(n.planned_end, t.end_time) // 3600 AS VARCHAR), 2, '0') || ':' ||
           lpad(CAST((coalesce(n.planned_end, t.end_time) % 3600) // 60 AS VARCHAR), 2, '0') END AS plan_end,
         n.status, 1 AS planned
  FROM ranked n LEFT JOIN shifts t ON n.shift_id = t.shift_id WHERE n.rn = 1),
att AS (
  SELECT employee_id, work_date, strftime(check_in, '%H:%M') AS check_in, strftime(check_out, '%H:%M') AS check_out, status
  FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY attendance_id) AS rn FROM attendance)
  WHERE rn = 1),
sheet AS (
  SELECT coalesce(p.employee_id, a.employee_id) AS employee_id, coalesce(p.work_date, a.work_date) AS work_date,
         p.planned IS NOT NULL AS has_plan, p.plan_start, p.plan_end, p.status AS plan_status,
         a.employee_id IS NOT NULL AS has_attendance, a.check_in, a.check_out, a.status AS attendance_status
  FROM plan p FULL OUTER JOIN att a ON p.employee_id = a.employee_id AND p.work_date = a.work_date)
SELECT * FROM sheet)
SELECT * FROM final
