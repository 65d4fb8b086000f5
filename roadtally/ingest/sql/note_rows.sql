-- The lines of the notes files that carry a note.
-- job: ingest_station_notes
-- uses: delivered_cells
WITH filled AS (
    SELECT file_id,
           trim(last_value(nullif(cells[1], '') IGNORE NULLS) OVER so_far, blanks) AS number,
           trim(last_value(nullif(cells[2], '') IGNORE NULLS) OVER so_far, blanks) AS station_name,
           trim(cells[4], blanks) AS gap_from, trim(cells[5], blanks) AS gap_until, trim(cells[6], blanks) AS notes
    FROM delivered_cells
    WHERE kind = 'notes' AND line_no > 5 AND file_id IN (SELECT file_id FROM bulletin_lines WHERE line_no = 5)
    WINDOW so_far AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT file_id, CASE WHEN regexp_full_match(number, '[0-9]{1,18}') THEN number::BIGINT END AS station_id,
       station_name, gap_from, gap_until, notes
FROM filled
WHERE notes <> ''
