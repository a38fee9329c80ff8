-- with: known_projects
SELECT proj_id, proj_name, count(*) FILTER (recency = 1) AS headcount,
       (sum(hours_per_week) FILTER (recency = 1))::BIGINT AS total_hours,
       count(*) FILTER (recency > 1) AS superseded_rows
FROM known_projects JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY emp_id, proj_id
        ORDER BY assigned_at DESC NULLS LAST, exported_at DESC NULLS LAST,
                 hours_per_week DESC NULLS LAST
    ) AS recency
    FROM assignments WHERE emp_id IS NOT NULL
) USING (proj_id)
GROUP BY proj_id, proj_name
