-- with: projects, assignments, employees, effort
SELECT 'project_effort' AS section, proj_id AS row_id, proj_name AS row_name, total_hours AS amount
FROM effort WHERE place <= 20
UNION ALL SELECT 'employee_count', NULL, NULL, count(*) FROM employees
UNION ALL SELECT 'assignment_count', NULL, NULL, count(*) FROM assignments
