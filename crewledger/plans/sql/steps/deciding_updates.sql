SELECT * FROM employee_updates WHERE emp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, update_id DESC) = 1
