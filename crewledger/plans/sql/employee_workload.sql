-- with: staff
SELECT s.emp_id, full_name, count(a.emp_id) AS assignment_count,
       count(DISTINCT proj_id) AS project_count,
       coalesce(sum(hours_per_week), 0)::BIGINT AS total_hours,
       CASE WHEN count(a.emp_id) = 0 THEN 'unassigned' WHEN sum(hours_per_week) > 40 THEN 'over'
            ELSE 'within' END AS load_state
FROM staff s LEFT JOIN assignments a ON s.emp_id = a.emp_id
GROUP BY s.emp_id, full_name
