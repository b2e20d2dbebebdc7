-- Employees without the valid delete targets: not admins, not the actor.
WITH r AS (SELECT a.* FROM admin_actions a JOIN employees e ON e.employee_id = a.employee_id
           WHERE a.action = 'delete_employee' AND lower(e.role) <> 'admin' AND a.employee_id <> a.actor_id)
SELECT * FROM employees WHERE employee_id NOT IN (SELECT employee_id FROM r)
