-- with: csv_lines
-- One row per record. cell maps each header name to its cell, which is null if empty or missing.
SELECT r.file_id, r.folder, r.record_no, len(r.cells) - len(h.cells) AS surplus,
       map(h.cells, list_transform(list_resize(r.cells, len(h.cells)), lambda c: nullif(c, '')))
           AS cell
FROM csv_lines r JOIN csv_lines h ON r.file_id = h.file_id AND h.record_no = 0
WHERE r.record_no > 0
