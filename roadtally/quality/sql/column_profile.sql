-- Position, type and counts of every column of the raw tables.
-- job: raw_column_profile
WITH cells AS (
    SELECT 'annual_results' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM annual_results) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'adtwithclasses', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM adtwithclasses) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'station_notes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM station_notes) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT c.table_name, c.column_name, ordinal_position, replace(lower(data_type), 'varchar', 'string') AS data_type,
       count(cells.column_name) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
WHERE c.table_name IN ('annual_results', 'adtwithclasses', 'station_notes')
GROUP BY 1, 2, 3, 4
