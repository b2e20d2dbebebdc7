-- Scheme of each stored credential: blank, plain, pbkdf2 (well formed) or malformed.
WITH p AS (
  SELECT employee_id, password_hash AS v, string_split(password_hash, '$') AS parts FROM employees),
q AS (
  SELECT employee_id, v, parts,
         CASE WHEN regexp_full_match(parts[2], '[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS it,
         parts[3] AS salt, parts[4] AS k FROM p),
r AS (
  SELECT employee_id, v, it,
         v IS NULL OR regexp_full_match(v, '[\t\n\x0B\f\r\x{85}\pZ]*') AS blank,
         starts_with(v, 'PBKDF2$') AS hashed,
         len(parts) = 4 AND it >= 1
           AND regexp_full_match(salt, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
           AND length(salt) // 4 * 3 - (length(salt) - length(replace(salt, '=', ''))) >= 8
           AND regexp_full_match(k, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
           AND length(k) // 4 * 3 - (length(k) - length(replace(k, '=', ''))) >= 1 AS well
  FROM q)
SELECT employee_id, NOT coalesce(hashed, false) AS is_plain,
       CASE WHEN blank THEN 'blank' WHEN hashed AND coalesce(well, false) THEN 'pbkdf2'
            WHEN hashed THEN 'malformed' ELSE 'plain' END AS scheme,
       CASE WHEN NOT blank AND hashed AND coalesce(well, false) THEN it END AS iterations
FROM r
