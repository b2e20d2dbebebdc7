-- Every leave request, by employee, latest start first.
SELECT employee_id, leave_id, type, status, start_date, end_date, reason FROM leaves
ORDER BY employee_id, start_date DESC, leave_id
