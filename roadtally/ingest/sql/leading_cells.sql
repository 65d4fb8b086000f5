-- Each bulletin's header cells beside those of its first data line.
-- job: bulletin_preview
-- uses: delivered_cells
SELECT file_id, kind, cell_no, any_value(cell) FILTER (line_no = 6) AS title,
       any_value(cell) FILTER (line_no = 7) AS first_value
FROM (SELECT *, generate_subscripts(cells, 1)::INT AS cell_no, unnest(cells) AS cell FROM delivered_cells)
WHERE kind IN ('annual', 'classes') AND line_no IN (6, 7) AND cell <> ''
GROUP BY ALL
