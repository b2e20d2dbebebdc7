-- Leaves after applying the latest valid decision on each queued request.
WITH d AS (
  SELECT seq, leave_id, CASE WHEN action = 'approve_leave' THEN 'Approved' ELSE 'Rejected' END AS decision
  FROM admin_actions WHERE action IN ('approve_leave', 'reject_leave')),
queued AS (SELECT l.leave_id FROM leaves l JOIN employees e ON e.employee_id = l.employee_id WHERE l.status = 'Pending'),
valid AS (SELECT * FROM d WHERE leave_id IN (SELECT leave_id FROM queued)),
win AS (SELECT * FROM valid WHERE seq IN (SELECT max(seq) FROM valid GROUP BY leave_id))
SELECT l.leave_id, l.employee_id, l.type, coalesce(w.decision, l.status) AS status, l.start_date, l.end_date, l.reason
FROM leaves l LEFT JOIN win w ON w.leave_id = l.leave_id
