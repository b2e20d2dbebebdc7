-- Worked minutes and unpaired punches per employee and date, beside planned minutes and approved leave.
WITH used AS (SELECT DISTINCT employee_id, ts, seq, kind, CAST(ts AS DATE) AS work_date FROM punches
         WHERE employee_id IS NOT NULL AND ts IS NOT NULL AND kind IN ('in', 'out')),
ordered AS (SELECT *, lead(ts) OVER w AS next_ts, lead(kind) OVER w AS next_kind FROM used
            WINDOW w AS (PARTITION BY employee_id ORDER BY ts, seq)),
stretches AS (SELECT *, next_ts AS out_ts FROM ordered
              WHERE kind = 'in' AND next_kind = 'out' AND next_ts < ts + INTERVAL 24 HOURS),
plan AS (WITH ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY employee_id, work_date ORDER BY schedule_id DESC) AS rn
  FROM schedules s
), newest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT n.employee_id, n.work_date,
       CASE WHEN coalesce(n.planned_start, t.start_time) IS NOT NULL THEN
         lpad(CAST(coalesce(n.planned_start, t.start_time) // 3600 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST((coalesce(n.planned_start, t.start_time) % 3600) // 60 AS VARCHAR), 2, '0') END AS plan_start,
       CASE WHEN coalesce(n.planned_end, t.end_time) IS NOT NULL THEN
         lpad(CAST(coalesce(n.planned_end, t.end_time) // 3600 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST((coalesce(n.planned_end, t.end_time) % 3600) // 60 AS VARCHAR), 2, '0') END AS plan_end,
       n.status
FROM newest n LEFT JOIN shifts t ON n.shift_id = t.shift_id),
worked AS (SELECT employee_id, work_date, sum(epoch_us(out_ts) - epoch_us(ts)) // 60000000 AS minutes, count(*) AS n FROM stretches GROUP BY ALL),
ended AS (SELECT employee_id, CAST(out_ts AS DATE) AS work_date, count(*) AS n FROM stretches GROUP BY ALL),
days AS (SELECT employee_id, work_date, count(*) AS n FROM used GROUP BY ALL)
SELECT d.employee_id, d.work_date, CAST(coalesce(w.minutes, 0) AS BIGINT), d.n - coalesce(w.n, 0) - coalesce(e.n, 0),
       ((CAST(substr(p.plan_end, 1, 2) AS INT) * 60 + CAST(substr(p.plan_end, 4, 2) AS INT)) - (CAST(substr(p.plan_start, 1, 2) AS INT) * 60 + CAST(substr(p.plan_start, 4, 2) AS INT)) + CASE WHEN p.plan_end <= p.plan_start THEN 1440 ELSE 0 END),
       EXISTS (SELECT 1 FROM leaves l WHERE l.employee_id = d.employee_id AND l.status = 'Approved' AND d.work_date BETWEEN l.start_date AND l.end_date)
FROM days d
LEFT JOIN worked w ON w.employee_id = d.employee_id AND w.work_date = d.work_date
LEFT JOIN ended e ON e.employee_id = d.employee_id AND e.work_date = d.work_date
LEFT JOIN plan p ON p.employee_id = d.employee_id AND p.work_date = d.work_date
