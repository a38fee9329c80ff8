-- with: deciding_updates
SELECT emp_id, full_name, phone_numbers, profilejson, dept_id, manager_id, hire_date,
       update_id AS last_update_id
FROM deciding_updates WHERE op <> 'delete'
UNION ALL
SELECT *, NULL FROM employees ANTI JOIN deciding_updates USING (emp_id)
