-- with: csv_values
WITH further AS (
    SELECT coalesce(list_sort(list(DISTINCT name)), []) AS names
    FROM (SELECT unnest(cells) AS name FROM csv_lines WHERE folder = 'employees' AND record_no = 0)
    WHERE name NOT IN ('emp_id', 'full_name', 'phone_numbers', 'profilejson', 'dept_id',
                       'manager_id', 'hire_date')
), documents AS (
    SELECT *, CASE WHEN json_valid(profilejson) THEN profilejson::JSON
                   ELSE TRY_CAST(replace(profilejson, '''', '"') AS JSON) END AS document
    FROM csv_values WHERE folder = 'employees'
), latest_first AS (
    SELECT *, list_reverse(json_extract(document, '$.*')) AS contents,
           CASE WHEN json_type(document) = 'OBJECT' THEN list_reverse(json_keys(document)) END AS keys
    FROM documents
)
SELECT file_id, emp_id,
       list_transform(names, lambda n: {'name': n, 'value': cell[n]}) AS further_columns,
       TRY_CAST(regexp_extract(contents[list_position(keys, 'experience')]::VARCHAR, '^-?[0-9]+$')
                AS INTEGER) AS experience,
       CASE contents[list_position(keys, 'remote')]::VARCHAR
           WHEN 'true' THEN true WHEN 'false' THEN false END AS remote
FROM latest_first, further
