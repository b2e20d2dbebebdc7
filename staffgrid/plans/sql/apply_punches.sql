-- Attendance after folding the whole in/out punch log, as if each punch were clicked in order.
WITH used AS (SELECT *, CAST(ts AS DATE) AS work_date FROM punches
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
WHERE NOT EXISTS (SELECT 1 FROM attendance a WHERE a.employee_id = f.employee_id AND a.work_date = f.work_date)
