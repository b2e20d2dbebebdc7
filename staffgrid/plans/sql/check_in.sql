-- Attendance after the check-in punches: filled or created records marked Present.
WITH used AS (SELECT *, CAST(ts AS DATE) AS work_date FROM punches
              WHERE kind = 'in' AND employee_id IS NOT NULL AND ts IS NOT NULL),
fi AS (SELECT employee_id, work_date, ts AS i_ts, seq AS i_seq FROM (
         SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY ts, seq) AS rn FROM used) WHERE rn = 1),
h AS (SELECT coalesce(max(attendance_id), 0) AS h FROM attendance),
m AS (SELECT min(seq) AS m FROM used)
SELECT a.attendance_id, a.employee_id, a.work_date,
       CASE WHEN f.i_ts IS NOT NULL THEN coalesce(a.check_in, f.i_ts) ELSE a.check_in END AS check_in,
       a.check_out,
       CASE WHEN f.i_ts IS NOT NULL THEN 'Present' ELSE a.status END AS status
FROM attendance a LEFT JOIN fi f ON f.employee_id = a.employee_id AND f.work_date = a.work_date
UNION ALL
SELECT h.h + 1 + fi.i_seq - m.m, fi.employee_id, fi.work_date, fi.i_ts, NULL, 'Present'
FROM fi, h, m
WHERE NOT EXISTS (SELECT 1 FROM attendance a WHERE a.employee_id = fi.employee_id AND a.work_date = fi.work_date)
