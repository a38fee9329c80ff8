SELECT 'projects' AS table_name, count(*) AS row_count FROM projects
UNION ALL SELECT 'assignments', count(*) FROM assignments
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'departments', count(*) FROM departments
