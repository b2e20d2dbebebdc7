-- Punch rows that cannot be applied, once per seq, with the first failed rule.
SELECT DISTINCT seq, employee_id, ts, kind, reason FROM (
  SELECT p.*, CASE WHEN p.employee_id IS NULL THEN 'null_employee'
                   WHEN p.ts IS NULL THEN 'null_ts'
                   WHEN p.kind IS NULL OR p.kind NOT IN ('in', 'out') THEN 'bad_kind'
                   WHEN p.employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) THEN 'unknown_employee'
              END AS reason
  FROM punches p) WHERE reason IS NOT NULL
