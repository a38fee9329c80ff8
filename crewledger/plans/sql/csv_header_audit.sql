-- with: csv_lines
WITH headers AS (
    SELECT f.file_id, f.folder, coalesce(l.cells, []) AS header_names
    FROM extract_files f LEFT JOIN csv_lines l ON f.file_id = l.file_id AND l.record_no = 0
), usual_headers AS (
    SELECT folder, header_names AS usual FROM headers WHERE len(header_names) > 0
    GROUP BY folder, header_names
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, min(file_id)) = 1
), compared AS (
    SELECT *, CASE WHEN len(header_names) = 0 THEN 'empty' WHEN header_names = usual THEN 'same'
                   WHEN list_sort(header_names) = list_sort(usual) THEN 'reordered'
                   ELSE 'different' END AS verdict
    FROM headers LEFT JOIN usual_headers USING (folder)
)
SELECT file_id, folder, header_names, verdict,
       if(verdict = 'different', list_filter(usual, lambda n: n NOT IN header_names), [])
           AS missing_names,
       if(verdict = 'different', list_filter(header_names, lambda n: n NOT IN usual), [])
           AS extra_names
FROM compared
