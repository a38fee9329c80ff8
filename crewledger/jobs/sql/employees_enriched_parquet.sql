-- with: profiles
SELECT emp_id, full_name, phone_numbers, profilejson, dept_id, manager_id, hire_date, phone_array,
       experience_years
FROM profiles
