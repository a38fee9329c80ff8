SELECT DISTINCT emp_id, proj_id, hours_per_week, timezone('UTC', assigned_at) AS assigned_at
FROM assignments
