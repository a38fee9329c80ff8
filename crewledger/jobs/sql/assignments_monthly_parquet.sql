SELECT date_trunc('month', timezone('UTC', assigned_at))::DATE AS month_start,
       count(*) AS row_count, coalesce(sum(hours_per_week), 0)::BIGINT AS total_hours
FROM assignments GROUP BY 1
