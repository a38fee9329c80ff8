-- with: csv_values
-- The branch offices' bookings. Naming this step puts them in place of the assignments table.
SELECT emp_id, proj_id, hours_per_week, assigned_at FROM csv_values WHERE folder = 'assignments'
