-- with: known_projects, experiences
SELECT proj_id,
       coalesce(sum(hours_per_week) FILTER (experience < 5), 0)::BIGINT AS junior_hours,
       coalesce(sum(hours_per_week) FILTER (experience BETWEEN 5 AND 9), 0)::BIGINT AS mid_hours,
       coalesce(sum(hours_per_week) FILTER (experience >= 10), 0)::BIGINT AS senior_hours,
       coalesce(sum(hours_per_week) FILTER (experience IS NULL), 0)::BIGINT AS unknown_hours
FROM known_projects JOIN assignments USING (proj_id) LEFT JOIN experiences USING (emp_id)
GROUP BY proj_id
