-- Distinct planned and present employees per department and clock hour.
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
intervals AS (
  SELECT employee_id, 'present' AS source, ts AS a, out_ts AS b FROM stretches
  UNION ALL
  SELECT employee_id, 'planned', CAST(work_date AS TIMESTAMP) + to_minutes((CAST(substr(plan_start, 1, 2) AS INT) * 60 + CAST(substr(plan_start, 4, 2) AS INT))),
         CAST(work_date AS TIMESTAMP) + to_minutes((CAST(substr(plan_start, 1, 2) AS INT) * 60 + CAST(substr(plan_start, 4, 2) AS INT)) + ((CAST(substr(plan_end, 1, 2) AS INT) * 60 + CAST(substr(plan_end, 4, 2) AS INT)) - (CAST(substr(plan_start, 1, 2) AS INT) * 60 + CAST(substr(plan_start, 4, 2) AS INT)) + CASE WHEN plan_end <= plan_start THEN 1440 ELSE 0 END))
  FROM plan WHERE plan_start IS NOT NULL AND plan_end IS NOT NULL),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-25', TIMESTAMP '2024-04-30 23:00', INTERVAL 1 HOUR)) AS hour_start)
SELECT e.department_id, h.hour_start, count(DISTINCT CASE WHEN source = 'planned' THEN i.employee_id END),
       count(DISTINCT CASE WHEN source = 'present' THEN i.employee_id END)
FROM intervals i JOIN hours h ON i.a < h.hour_start + INTERVAL 1 HOUR AND i.b > h.hour_start AND i.a < i.b
JOIN employees e ON e.employee_id = i.employee_id
GROUP BY ALL
