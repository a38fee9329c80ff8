WITH versions AS (
    SELECT DISTINCT emp_id, changed_at, update_id, op <> 'delete' AS present,
           [full_name, phone_numbers, profilejson, dept_id::VARCHAR, manager_id::VARCHAR,
            hire_date::VARCHAR] AS details
    FROM (SELECT *, 'upsert' AS op FROM employees UNION ALL BY NAME FROM employee_updates)
), applied AS (
    SELECT * FROM versions WHERE emp_id IS NOT NULL
    QUALIFY update_id IS NOT DISTINCT FROM max(update_id) OVER (PARTITION BY emp_id, changed_at)
), steps AS (
    SELECT *, dense_rank() OVER (PARTITION BY emp_id ORDER BY changed_at NULLS FIRST) AS step
    FROM applied
), compared AS (
    SELECT later.update_id, later.present, coalesce(earlier.present, false) AS was_present,
           list_filter(
               ['full_name', 'phone_numbers', 'profilejson', 'dept_id', 'manager_id', 'hire_date'],
               lambda n, i: later.present AND earlier.present
                   AND later.details[i] IS DISTINCT FROM earlier.details[i]
           ) AS names
    FROM steps later
    LEFT JOIN steps earlier ON earlier.emp_id = later.emp_id AND earlier.step = later.step - 1
    QUALIFY row_number() OVER (PARTITION BY later.update_id ORDER BY len(names), names) = 1
)
SELECT emp_id, timezone('UTC', changed_at) AS changed_at, update_id,
       CASE WHEN emp_id IS NULL THEN 'ignored'
            WHEN compared.present IS NULL THEN 'superseded'
            WHEN compared.present AND NOT was_present THEN 'hired'
            WHEN was_present AND NOT compared.present THEN 'left'
            WHEN len(names) > 0 THEN 'changed' ELSE 'no_effect' END AS effect,
       coalesce(names, []) AS changed_columns
FROM versions LEFT JOIN compared USING (update_id) WHERE update_id IS NOT NULL
