-- Stored schedules whose key some change record's original names.
SELECT * FROM schedules
WHERE schedule_id IN (SELECT before.schedule_id FROM schedule_changes WHERE before.schedule_id IS NOT NULL)
