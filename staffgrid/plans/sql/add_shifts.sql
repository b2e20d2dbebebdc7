-- Shift templates plus the valid typed templates, keyed H + 1 + seq - m.
WITH f AS (SELECT seq, shift_id, shift_name,
         substring(regexp_replace(shift_name, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), 1, 100) AS name,
         regexp_replace(start_text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS st,
         regexp_replace(end_text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS et,
         regexp_replace(break_text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS bt
           FROM admin_actions WHERE action = 'add_shift'),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(st, '([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.[0-9]+)?)?')
          AND CAST(regexp_extract(st, '^([0-9]{1,2}):([0-9]{1,2})', 1) AS INT) <= 23
          AND CAST(regexp_extract(st, '^([0-9]{1,2}):([0-9]{1,2})', 2) AS INT) <= 59
          AND coalesce(TRY_CAST(NULLIF(regexp_extract(st, '^[0-9]{1,2}:[0-9]{1,2}:([0-9]{1,2})', 1), '') AS INT), 0) <= 59
         THEN CAST(regexp_extract(st, '^([0-9]{1,2}):([0-9]{1,2})', 1) AS INT) * 3600
            + CAST(regexp_extract(st, '^([0-9]{1,2}):([0-9]{1,2})', 2) AS INT) * 60
            + coalesce(TRY_CAST(NULLIF(regexp_extract(st, '^[0-9]{1,2}:[0-9]{1,2}:([0-9]{1,2})', 1), '') AS INT), 0) END AS start_time,
    CASE WHEN regexp_full_match(et, '([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.[0-9]+)?)?')
          AND CAST(regexp_extract(et, '^([0-9]{1,2}):([0-9]{1,2})', 1) AS INT) <= 23
          AND CAST(regexp_extract(et, '^([0-9]{1,2}):([0-9]{1,2})', 2) AS INT) <= 59
          AND coalesce(TRY_CAST(NULLIF(regexp_extract(et, '^[0-9]{1,2}:[0-9]{1,2}:([0-9]{1,2})', 1), '') AS INT), 0) <= 59
         THEN CAST(regexp_extract(et, '^([0-9]{1,2}):([0-9]{1,2})', 1) AS INT) * 3600
            + CAST(regexp_extract(et, '^([0-9]{1,2}):([0-9]{1,2})', 2) AS INT) * 60
            + coalesce(TRY_CAST(NULLIF(regexp_extract(et, '^[0-9]{1,2}:[0-9]{1,2}:([0-9]{1,2})', 1), '') AS INT), 0) END AS end_time,
    CASE WHEN regexp_full_match(bt, '[+-]?[0-9]+')
          AND TRY_CAST(ltrim(bt, '+') AS HUGEINT) BETWEEN -32768 AND 32767
         THEN CAST(ltrim(bt, '+') AS SMALLINT) END AS break_minutes
  FROM f),
h AS (SELECT coalesce(max(shift_id), 0) AS h FROM shifts),
m AS (SELECT min(seq) AS m FROM f)
SELECT shift_id, name, start_time, end_time, break_minutes FROM shifts
UNION ALL
SELECT h.h + 1 + p.seq - m.m, p.name, p.start_time, p.end_time, p.break_minutes
FROM p, h, m
WHERE coalesce(p.name, '') <> '' AND coalesce(p.st, '') <> '' AND coalesce(p.et, '') <> '' AND coalesce(p.bt, '') <> ''
  AND p.start_time IS NOT NULL AND p.end_time IS NOT NULL AND p.break_minutes IS NOT NULL
