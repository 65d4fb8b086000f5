-- Thirteen rows for each line that names a metric: its block's cells, and each value as text and as a number.
-- uses: delivered_cells, header_positions
WITH filled AS (
    SELECT *,
           trim(last_value(nullif(cells[1], '') IGNORE NULLS) OVER so_far, blanks) AS number,
           trim(last_value(nullif(cells[2], '') IGNORE NULLS) OVER so_far, blanks) AS station_name,
           trim(last_value(nullif(cells[4], '') IGNORE NULLS) OVER so_far, blanks) AS canton,
           trim(last_value(nullif(cells[5], '') IGNORE NULLS) OVER so_far, blanks) AS road,
           trim(cells[6], blanks) AS metric_type
    FROM delivered_cells
    WHERE kind IN ('annual', 'classes') AND line_no > 6
      AND file_id IN (SELECT file_id FROM bulletin_lines WHERE line_no = 6)
    WINDOW so_far AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT * EXCLUDE (cells, blanks, position),
       CASE WHEN regexp_full_match(number, '[0-9]{1,18}') THEN number::BIGINT END AS station_id,
       trim(cells[position], blanks) AS cell_text,
       CASE WHEN regexp_full_match(replace(cell_text, ',', ''), '[+-]?[0-9]+([.][0-9]+)?')
            THEN replace(cell_text, ',', '')::DOUBLE END AS reading
FROM (SELECT *, unnest(range(1, 14)) AS slot FROM filled WHERE metric_type <> '')
LEFT JOIN header_positions USING (file_id, slot)
