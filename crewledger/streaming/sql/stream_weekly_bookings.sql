SELECT proj_id, date_trunc('week', timezone('UTC', assigned_at))::DATE AS week_start,
       count(*) AS assignment_count, coalesce(sum(hours_per_week), 0)::BIGINT AS total_hours,
       count(*) FILTER (exported_at > assigned_at + INTERVAL 48 HOURS) AS late_count
FROM assignments WHERE proj_id IS NOT NULL AND assigned_at IS NOT NULL
GROUP BY 1, 2
