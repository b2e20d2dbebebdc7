-- Shift templates by id with times as HH:mm:ss.
SELECT shift_id, name,
       lpad(CAST(start_time // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((start_time % 3600) // 60 AS VARCHAR), 2, '0')
         || ':' || lpad(CAST(start_time % 60 AS VARCHAR), 2, '0') AS start_time,
       lpad(CAST(end_time // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((end_time % 3600) // 60 AS VARCHAR), 2, '0')
         || ':' || lpad(CAST(end_time % 60 AS VARCHAR), 2, '0') AS end_time,
       break_minutes
FROM shifts ORDER BY shift_id
