WITH rows_by_key AS (
    SELECT 'employees' AS table_name, emp_id AS key_id,
           ['full_name', 'phone_numbers', 'profilejson', 'dept_id', 'manager_id', 'hire_date']
               AS names,
           [full_name, phone_numbers, profilejson, dept_id::VARCHAR, manager_id::VARCHAR,
            hire_date::VARCHAR] AS cells
    FROM employees
    UNION ALL
    SELECT 'projects', proj_id, ['proj_name', 'dept_id'], [proj_name, dept_id::VARCHAR]
    FROM projects
    UNION ALL
    SELECT 'departments', dept_id, ['dept_name', 'site'], [dept_name, site] FROM departments
), repeated AS (
    SELECT table_name, key_id, names, count(*) AS row_count, list(DISTINCT cells) AS versions
    FROM rows_by_key WHERE key_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT table_name, key_id, row_count, len(versions) AS version_count,
       list_filter(names, lambda name, i:
           len(list_filter(versions, lambda v: v[i] IS DISTINCT FROM versions[1][i])) > 0
       ) AS differing_columns
FROM repeated
