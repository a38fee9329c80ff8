-- with: effort
WITH stored AS (
    SELECT ['emp_id', 'full_name', 'phone_numbers', 'profilejson', 'dept_id', 'manager_id',
            'hire_date'] AS names,
           count(*) AS row_count
    FROM employees
)
SELECT 'project_effort' AS output_name, 'csv' AS file_format,
       ['proj_id', 'proj_name', 'total_hours'] AS column_names, count(*) AS row_count
FROM effort
UNION ALL
SELECT 'employees_parsed', 'parquet', names || ['profile_parsed', 'experience', 'skills'], row_count
FROM stored
UNION ALL
SELECT 'employees', 'parquet', names || ['phone_array', 'experience_years'], row_count FROM stored
