-- Shift templates without the ones deleted by id.
SELECT * FROM shifts
WHERE shift_id NOT IN (SELECT shift_id FROM admin_actions WHERE action = 'delete_shift' AND shift_id IS NOT NULL)
