-- with: staff
WITH updates AS (
    SELECT * FROM employee_updates
    QUALIFY row_number() OVER (PARTITION BY emp_id, changed_at ORDER BY update_id DESC) = 1
)
SELECT CASE WHEN u.op = 'delete' THEN 'left'
            WHEN u.op IS NOT NULL OR s.emp_id IS NOT NULL THEN 'employed'
            ELSE 'unknown' END AS staff_state,
       CASE WHEN u.op IS NULL THEN s.dept_id WHEN u.op <> 'delete' THEN u.dept_id END AS dept_id,
       count(*) AS assignment_count, coalesce(sum(hours_per_week), 0)::BIGINT AS total_hours
FROM assignments a
ASOF LEFT JOIN updates u ON a.emp_id = u.emp_id AND a.assigned_at >= u.changed_at
LEFT JOIN staff s ON a.emp_id = s.emp_id
WHERE a.emp_id IS NOT NULL AND a.assigned_at IS NOT NULL
GROUP BY 1, 2
