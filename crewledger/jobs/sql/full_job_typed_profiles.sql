-- with: projects, assignments, employees, effort, profiles
SELECT 'project_effort' AS output_name, proj_id AS row_id, proj_name AS row_name, total_hours,
       NULL::INTEGER AS experience, NULL::VARCHAR[] AS skills
FROM effort
UNION ALL
SELECT 'employees_parsed', emp_id, full_name, NULL, experience, skills FROM profiles
