-- Lateness, early leaving and overtime of each plan; a stretch counts for the plan it shares most time with.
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
plans AS (SELECT employee_id, work_date, CAST(work_date AS TIMESTAMP) + to_minutes((CAST(substr(plan_start, 1, 2) AS INT) * 60 + CAST(substr(plan_start, 4, 2) AS INT))) AS a,
                 CAST(work_date AS TIMESTAMP) + to_minutes((CAST(substr(plan_end, 1, 2) AS INT) * 60 + CAST(substr(plan_end, 4, 2) AS INT)) + CASE WHEN plan_end <= plan_start THEN 1440 ELSE 0 END) AS b
          FROM plan WHERE plan_start IS NOT NULL AND plan_end IS NOT NULL AND work_date BETWEEN DATE '2024-03-25' AND DATE '2024-04-30'),
shared AS (SELECT p.employee_id, p.work_date, s.ts, s.out_ts, epoch_us(least(p.b, s.out_ts)) - epoch_us(greatest(p.a, s.ts)) AS us
           FROM plans p JOIN stretches s ON s.employee_id = p.employee_id AND s.ts < p.b AND s.out_ts > p.a AND s.ts < s.out_ts),
own AS (SELECT employee_id, work_date, min(ts) AS first_in, max(out_ts) AS last_out, sum(epoch_us(out_ts) - epoch_us(ts) - us) AS over
        FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, ts, out_ts ORDER BY us DESC, work_date) AS rn FROM shared) WHERE rn = 1 GROUP BY ALL)
SELECT p.employee_id, p.work_date, o.first_in, o.last_out,
       CASE WHEN o.first_in IS NOT NULL THEN greatest(0, epoch_us(o.first_in) - epoch_us(p.a)) // 60000000 END,
       CASE WHEN o.first_in IS NOT NULL THEN greatest(0, epoch_us(p.b) - epoch_us(o.last_out)) // 60000000 END,
       CAST(o.over // 60000000 AS BIGINT),
       EXISTS (SELECT 1 FROM leaves l WHERE l.employee_id = p.employee_id AND l.status = 'Approved' AND p.work_date BETWEEN l.start_date AND l.end_date)
FROM plans p LEFT JOIN own o ON o.employee_id = p.employee_id AND o.work_date = p.work_date
