-- with: known_projects
WITH months AS (
    SELECT proj_id, date_trunc('month', timezone('UTC', assigned_at))::DATE AS month_start,
           coalesce(sum(hours_per_week), 0)::BIGINT AS added_hours
    FROM known_projects JOIN assignments USING (proj_id)
    WHERE assigned_at IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       (sum(m.added_hours) OVER (PARTITION BY m.proj_id ORDER BY m.month_start))::BIGINT
           AS running_hours,
       m.added_hours - coalesce(b.added_hours, 0) AS change_hours
FROM months m
LEFT JOIN months b ON m.proj_id = b.proj_id AND b.month_start = m.month_start - INTERVAL 1 MONTH
