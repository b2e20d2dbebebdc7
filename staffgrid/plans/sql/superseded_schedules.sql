-- Schedule rows hidden by a newer row of the same employee-day.
SELECT schedule_id, employee_id, work_date, winner_id FROM (
  SELECT *, max(schedule_id) OVER (PARTITION BY employee_id, work_date) AS winner_id FROM schedules)
WHERE schedule_id <> winner_id
