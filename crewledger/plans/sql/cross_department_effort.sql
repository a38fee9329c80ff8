-- with: staff, known_projects
SELECT *, total_hours / nullif(sum(total_hours) OVER (PARTITION BY home_dept_id), 0) AS home_share
FROM (
    SELECT s.dept_id AS home_dept_id, p.dept_id AS owner_dept_id,
           count(DISTINCT emp_id) AS employee_count,
           coalesce(sum(hours_per_week), 0)::BIGINT AS total_hours
    FROM assignments JOIN staff s USING (emp_id) JOIN known_projects p USING (proj_id)
    GROUP BY s.dept_id, p.dept_id
)
