-- with: projects, assignments, employees, effort, profiles
SELECT 'project_effort' AS output_name, proj_id AS row_id, proj_name AS row_name, total_hours,
       NULL::VARCHAR[] AS phone_array, NULL::VARCHAR AS experience_years
FROM effort
UNION ALL
SELECT 'employees', emp_id, full_name, NULL, phone_array, experience_years FROM profiles
