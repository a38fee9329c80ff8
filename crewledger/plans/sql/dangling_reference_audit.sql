SELECT link_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'assignments.proj_id' AS link_name, proj_id AS missing_id
    FROM assignments ANTI JOIN projects USING (proj_id)
    UNION ALL
    SELECT 'assignments.emp_id', emp_id FROM assignments ANTI JOIN employees USING (emp_id)
    UNION ALL
    SELECT 'employees.manager_id', e.manager_id
    FROM employees e ANTI JOIN employees m ON e.manager_id = m.emp_id
    UNION ALL
    SELECT 'employees.dept_id', dept_id FROM employees ANTI JOIN departments USING (dept_id)
    UNION ALL
    SELECT 'projects.dept_id', dept_id FROM projects ANTI JOIN departments USING (dept_id)
)
WHERE missing_id IS NOT NULL GROUP BY link_name, missing_id
