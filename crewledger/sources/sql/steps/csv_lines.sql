-- The records of every archived file with their unquoted cells. The header has record_no 0.
WITH styled AS (
    SELECT file_id, folder, csv_text, quoting IS NOT DISTINCT FROM 'doubled' AS doubled
    FROM extract_files
), cut AS (
    SELECT file_id, folder, doubled,
           CASE WHEN doubled THEN regexp_extract_all(csv_text, '(?:"(?:[^"]|"")*"|[^"\r\n])+')
                ELSE regexp_extract_all(csv_text, '(?s)(?:"(?:[^"\\]|\\.)*"|[^"\r\n])+')
           END AS records
    FROM styled
), written AS (
    SELECT file_id, folder, doubled, record_no - 1 AS record_no,
           CASE WHEN doubled THEN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
                ELSE regexp_extract_all(',' || record, '(?s),("(?:[^"\\]|\\.)*"|[^,]*)', 1)
           END AS cells
    FROM (
        SELECT file_id, folder, doubled, unnest(records) AS record,
               generate_subscripts(records, 1) AS record_no
        FROM cut
    )
)
SELECT file_id, folder, record_no,
       list_transform(cells, lambda cell:
           CASE WHEN NOT starts_with(cell, '"') THEN cell
                WHEN doubled THEN replace(cell[2:-2], '""', '"')
                ELSE regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g')
           END) AS cells
FROM written
