-- with: known_projects
SELECT proj_id, total_hours, row_number() OVER ranking AS place,
       (sum(total_hours) OVER ranking)::BIGINT AS running_hours,
       sum(total_hours) OVER ranking / nullif(sum(total_hours) OVER (), 0) AS running_share
FROM (
    SELECT proj_id, coalesce(sum(hours_per_week), 0)::BIGINT AS total_hours
    FROM known_projects JOIN assignments USING (proj_id) GROUP BY proj_id
)
WINDOW ranking AS (ORDER BY total_hours DESC, proj_id)
