-- with: staff, known_projects
SELECT dept_id, min(dept_name) AS dept_name,
       (SELECT count(*) FROM staff s WHERE s.dept_id = d.dept_id) AS employee_count,
       (SELECT count(*) FROM known_projects p WHERE p.dept_id = d.dept_id) AS project_count,
       (SELECT coalesce(sum(hours_per_week), 0)::BIGINT
        FROM known_projects p JOIN assignments USING (proj_id)
        WHERE p.dept_id = d.dept_id) AS total_hours
FROM departments d WHERE dept_id IS NOT NULL GROUP BY dept_id
