-- with: csv_values
-- The branch offices' staff. Naming this step puts them in place of the employees table.
SELECT file_id, emp_id, full_name, phone_numbers, profilejson, dept_id, manager_id, hire_date
FROM csv_values WHERE folder = 'employees'
