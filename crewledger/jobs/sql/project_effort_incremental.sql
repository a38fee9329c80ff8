SELECT proj_id, proj_name, sum(hours_per_week)::BIGINT AS total_hours,
       (sum(hours_per_week) FILTER (
           exported_at IS NULL OR exported_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
       ))::BIGINT AS previous_hours
FROM projects JOIN assignments USING (proj_id)
GROUP BY proj_id, proj_name
