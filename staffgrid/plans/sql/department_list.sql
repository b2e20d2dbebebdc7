-- Departments by lower-cased name, then id.
SELECT department_id, name FROM departments ORDER BY lower(name), department_id
