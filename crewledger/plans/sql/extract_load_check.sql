-- with: csv_records
SELECT folder, file_count, record_count, repeated_files,
       CASE WHEN file_count = 0 THEN 'missing' WHEN record_count = 0 THEN 'empty' ELSE 'ok' END
           AS load_state
FROM (
    SELECT o.folder, count(file_id) AS file_count,
           (SELECT count(*) FROM csv_records r WHERE r.folder = o.folder) AS record_count,
           count(file_id) - count(DISTINCT csv_text) AS repeated_files
    FROM unnest(['projects', 'assignments', 'employees', 'departments', 'archive']) o(folder)
    LEFT JOIN extract_files f ON o.folder = f.folder
    GROUP BY o.folder
)
