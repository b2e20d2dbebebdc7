-- Accounts merged into the newest with the same login, and the rows that move with them.
WITH keyed AS (SELECT employee_id, regexp_replace(lower(login), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS login_key FROM employees),
removed AS (SELECT k.employee_id, w.survivor_id FROM keyed k
            JOIN (SELECT login_key, max(employee_id) AS survivor_id FROM keyed GROUP BY 1) w USING (login_key)
            WHERE login_key <> '' AND k.employee_id <> w.survivor_id)
SELECT employee_id, survivor_id, (SELECT count(*) FROM schedules s WHERE s.employee_id = r.employee_id),
       (SELECT count(*) FROM attendance a WHERE a.employee_id = r.employee_id), (SELECT count(*) FROM leaves l WHERE l.employee_id = r.employee_id)
FROM removed r
