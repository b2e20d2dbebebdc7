-- Every stored schedules row, values unchanged.
SELECT schedule_id, employee_id, work_date, shift_id, planned_start, planned_end, status FROM schedules
