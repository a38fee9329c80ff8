SELECT unnest(['doubled', 'backslash']) AS quoting, emp_id, nullif(full_name, '') AS full_name,
       nullif(phone_numbers, '') AS phone_numbers, nullif(profilejson, '') AS profilejson,
       dept_id, manager_id, hire_date
FROM employees
