-- with: known_projects
SELECT CASE grouping(site, dept_id) WHEN 0 THEN 'department' WHEN 1 THEN 'site' ELSE 'all' END
           AS grain,
       site, dept_id, dept_name, count(DISTINCT proj_id) AS project_count,
       coalesce(sum(hours_per_week), 0)::BIGINT AS total_hours
FROM known_projects JOIN assignments USING (proj_id)
LEFT JOIN (
    SELECT dept_id, min(site) AS site, min(dept_name) AS dept_name FROM departments GROUP BY dept_id
) USING (dept_id)
GROUP BY GROUPING SETS ((site, dept_id, dept_name), (site), ())
