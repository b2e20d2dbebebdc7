-- Attendance after the check-out punches: each day's last check-out overwrites its records.
WITH used AS (SELECT *, CAST(ts AS DATE) AS work_date FROM punches
              WHERE kind = 'out' AND employee_id IS NOT NULL AND ts IS NOT NULL),
lo AS (SELECT employee_id, work_date, ts AS o_ts FROM (
         SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY ts DESC, seq DESC) AS rn FROM used)
       WHERE rn = 1)
SELECT a.attendance_id, a.employee_id, a.work_date, a.check_in,
       CASE WHEN o.o_ts IS NOT NULL THEN o.o_ts ELSE a.check_out END AS check_out, a.status
FROM attendance a LEFT JOIN lo o ON o.employee_id = a.employee_id AND o.work_date = a.work_date
