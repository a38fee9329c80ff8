-- with: csv_records
-- The typed value of every known column, for the records of all folders.
SELECT *,
       TRY_CAST(regexp_extract(cell['emp_id'], '^[+-]?[0-9]+$') AS BIGINT) AS emp_id,
       TRY_CAST(regexp_extract(cell['proj_id'], '^[+-]?[0-9]+$') AS BIGINT) AS proj_id,
       TRY_CAST(regexp_extract(cell['dept_id'], '^[+-]?[0-9]+$') AS BIGINT) AS dept_id,
       TRY_CAST(regexp_extract(cell['manager_id'], '^[+-]?[0-9]+$') AS BIGINT) AS manager_id,
       TRY_CAST(regexp_extract(cell['hours_per_week'], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
           AS hours_per_week,
       TRY_CAST(regexp_extract(cell['hire_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS hire_date,
       try_strptime(regexp_extract(cell['assigned_at'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                    '%Y-%m-%d %H:%M:%S') AS assigned_at,
       cell['proj_name'] AS proj_name, cell['full_name'] AS full_name,
       cell['phone_numbers'] AS phone_numbers, cell['profilejson'] AS profilejson
FROM csv_records
