-- Login keys held by several accounts, their ids and the account sign-in picks.
SELECT regexp_replace(lower(login), '[\t\n\x0B\f\r\x{85}\pZ]+$', '') AS login_key, count(*) AS n_accounts,
       list_sort(list(employee_id)) AS employee_ids, max(employee_id) AS winner_id
FROM employees GROUP BY 1 HAVING count(*) >= 2
