-- Employee-days with two or more distinct attendance ids, and the lowest one.
SELECT employee_id, work_date, count(DISTINCT attendance_id) AS n_rows, min(attendance_id) AS kept_id
FROM attendance GROUP BY employee_id, work_date HAVING count(DISTINCT attendance_id) >= 2
