WITH cells AS (
    SELECT 'projects' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM projects)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'assignments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM assignments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'employees', * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'departments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM departments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), declared AS (
    SELECT 'projects' AS table_name, column_name, column_type FROM (DESCRIBE projects)
    UNION ALL SELECT 'assignments', column_name, column_type FROM (DESCRIBE assignments)
    UNION ALL SELECT 'employees', column_name, column_type FROM (DESCRIBE employees)
    UNION ALL SELECT 'departments', column_name, column_type FROM (DESCRIBE departments)
)
SELECT d.table_name, d.column_name, count(c.table_name) AS row_count,
       count(c.table_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM declared d LEFT JOIN cells c ON d.table_name = c.table_name AND d.column_name = c.column_name
GROUP BY d.table_name, d.column_name
