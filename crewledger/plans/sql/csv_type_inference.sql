-- with: csv_records
WITH cells AS (
    SELECT folder, file_id, unnest(map_keys(cell)) AS column_name, unnest(map_values(cell)) AS cell
    FROM csv_records
    UNION ALL
    SELECT folder, file_id, unnest(cells), NULL FROM csv_lines WHERE record_no = 0
), fits AS (
    SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole,
           regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
           regexp_full_match(cell, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
               AND try_strptime(cell, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL AS is_instant
    FROM cells
), types AS (
    SELECT folder, column_name, file_id,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN count(cell) = count(TRY_CAST(cell AS INT)) AND bool_and(is_whole) THEN 'int'
                WHEN count(cell) = count(TRY_CAST(cell AS BIGINT)) AND bool_and(is_whole)
                    THEN 'bigint'
                WHEN bool_and(is_number) THEN 'double'
                WHEN count(cell) = count_if(is_instant)
                    THEN if(max(length(cell)) = 10, 'date', 'timestamp')
                ELSE 'string' END AS type_name
    FROM fits GROUP BY GROUPING SETS ((folder, column_name, file_id), (folder, column_name))
)
SELECT folder, column_name, f.type_name AS file_type, count(*) AS file_count,
       d.type_name AS folder_type
FROM types f JOIN types d USING (folder, column_name)
WHERE f.file_id IS NOT NULL AND d.file_id IS NULL
GROUP BY ALL
