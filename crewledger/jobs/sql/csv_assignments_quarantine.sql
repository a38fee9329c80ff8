-- with: csv_values
SELECT file_id, record_no,
       CASE WHEN surplus < 0 THEN 'short' WHEN surplus > 0 THEN 'long'
            WHEN (emp_id IS NULL AND cell['emp_id'] IS NOT NULL)
              OR (proj_id IS NULL AND cell['proj_id'] IS NOT NULL)
              OR (hours_per_week IS NULL AND cell['hours_per_week'] IS NOT NULL)
              OR (assigned_at IS NULL AND cell['assigned_at'] IS NOT NULL) THEN 'bad_value'
            ELSE 'ok' END AS verdict,
       emp_id, proj_id, hours_per_week, assigned_at
FROM csv_values WHERE folder = 'assignments'
