-- with: known_projects
SELECT proj_id,
       (row_number() OVER (PARTITION BY proj_id ORDER BY total_hours DESC, emp_id))::INTEGER
           AS place,
       emp_id, total_hours,
       total_hours / nullif(sum(total_hours) OVER (PARTITION BY proj_id), 0) AS project_share
FROM (
    SELECT proj_id, emp_id, coalesce(sum(hours_per_week), 0)::BIGINT AS total_hours
    FROM known_projects JOIN assignments USING (proj_id)
    WHERE emp_id IS NOT NULL GROUP BY proj_id, emp_id
)
QUALIFY place <= 3
