-- with: staff
WITH states AS (
    SELECT emp_id, NULL::TIMESTAMP AS since, true AS present, dept_id FROM staff
    UNION ALL
    SELECT emp_id, timezone('UTC', changed_at), op <> 'delete', if(op <> 'delete', dept_id, NULL)
    FROM employee_updates WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY emp_id ORDER BY since NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER in_time
         OR dept_id IS DISTINCT FROM lag(dept_id) OVER in_time
)
SELECT emp_id, since AS valid_from,
       lead(since) OVER (PARTITION BY emp_id ORDER BY since NULLS FIRST) AS valid_to, dept_id
FROM changes QUALIFY present
