-- Schedule rows and effective plans per shift template.
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY schedule_id DESC) AS rn
                 FROM schedules) WHERE rn = 1)
SELECT t.shift_id, t.name,
       (SELECT count(*) FROM schedules s WHERE s.shift_id = t.shift_id) AS n_schedules,
       (SELECT count(*) FROM newest n WHERE n.shift_id = t.shift_id) AS n_plans
FROM shifts t
