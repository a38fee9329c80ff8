-- with: deciding_updates
SELECT emp_id, update_id, timezone('UTC', changed_at) AS changed_at, full_name, dept_id,
       string_split(phone_numbers, '|') AS phone_array
FROM deciding_updates WHERE op <> 'delete'
