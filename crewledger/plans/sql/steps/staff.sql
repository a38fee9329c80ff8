-- One row per employee.
SELECT emp_id, min(full_name) AS full_name, min(dept_id) AS dept_id, min(manager_id) AS manager_id,
       min(hire_date) AS hire_date
FROM employees WHERE emp_id IS NOT NULL GROUP BY emp_id
