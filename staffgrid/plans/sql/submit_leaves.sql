-- Stored leaves plus the valid requests appended as Pending.
WITH r AS (
  SELECT *, regexp_replace(type, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS t FROM leave_requests),
h AS (SELECT coalesce(max(leave_id), 0) AS h FROM leaves),
m AS (SELECT min(seq) AS m FROM leave_requests)
SELECT leave_id, employee_id, type, status, start_date, end_date, reason FROM leaves
UNION ALL
SELECT h.h + 1 + r.seq - m.m, r.employee_id, r.t, 'Pending', r.start_date, r.end_date,
       substring(regexp_replace(r.reason, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), 1, 200)
FROM r, h, m
WHERE r.t IS NOT NULL AND r.t <> '' AND r.start_date IS NOT NULL AND r.end_date IS NOT NULL
  AND r.start_date <= r.end_date AND r.t IN ('Vacation', 'Sick', 'Personal')
