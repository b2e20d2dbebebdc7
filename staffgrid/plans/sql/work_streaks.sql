-- Runs of consecutive dates with a stored check-in or a check-in punch.
WITH dates AS (
  SELECT employee_id, work_date FROM attendance WHERE check_in IS NOT NULL
  UNION
  SELECT employee_id, CAST(ts AS DATE) FROM punches WHERE kind = 'in' AND employee_id IS NOT NULL AND ts IS NOT NULL),
starts AS (SELECT * FROM dates d WHERE NOT EXISTS (SELECT 1 FROM dates p WHERE p.employee_id = d.employee_id AND p.work_date = d.work_date - 1)),
ends AS (SELECT * FROM dates d WHERE NOT EXISTS (SELECT 1 FROM dates n WHERE n.employee_id = d.employee_id AND n.work_date = d.work_date + 1))
SELECT s.employee_id, s.work_date, min(e.work_date), min(e.work_date) - s.work_date + 1
FROM starts s JOIN ends e ON e.employee_id = s.employee_id AND e.work_date >= s.work_date GROUP BY 1, 2
