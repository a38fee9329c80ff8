SELECT proj_id, min(proj_name) AS proj_name, min(dept_id) AS dept_id
FROM projects WHERE proj_id IS NOT NULL GROUP BY proj_id
