-- with: staff
-- The hours of every employee over all projects.
SELECT emp_id, coalesce(sum(hours_per_week), 0)::BIGINT AS booked_hours
FROM staff LEFT JOIN assignments USING (emp_id) GROUP BY emp_id
