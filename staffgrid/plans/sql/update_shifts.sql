-- Shift templates after the latest valid typed update per template.
WITH f AS (SELECT seq, shift_id, shift_name,
         substring(regexp_replace(shift_name, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), 1, 100) AS name,
         regexp_replace(start_text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS st,
         regexp_replace(end_text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS et,
         regexp_replace(break_text, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS bt
           FROM admin_actions WHERE action = 'update_shift'),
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
v AS (SELECT * FROM p WHERE shift_id IN (SELECT shift_id FROM shifts)
        AND start_time IS NOT NULL AND end_time IS NOT NULL AND break_minutes IS NOT NULL),
w AS (SELECT * FROM v WHERE seq IN (SELECT max(seq) FROM v GROUP BY shift_id))
SELECT s.shift_id,
       CASE WHEN w.seq IS NOT NULL THEN coalesce(w.name, '') ELSE s.name END AS name,
       CASE WHEN w.seq IS NOT NULL THEN w.start_time ELSE s.start_time END AS start_time,
       CASE WHEN w.seq IS NOT NULL THEN w.end_time ELSE s.end_time END AS end_time,
       CASE WHEN w.seq IS NOT NULL THEN w.break_minutes ELSE s.break_minutes END AS break_minutes
FROM shifts s LEFT JOIN w ON w.shift_id = s.shift_id
