-- What each bulletin's header lacks.
-- job: bulletin_header_check
-- uses: header_positions
WITH lengths AS (
    SELECT file_id, count(*) AS n_lines, bool_or(line_no = 6) AS has_header FROM bulletin_lines GROUP BY ALL
), layouts AS (
    SELECT file_id, list(slot) AS slots, min(position) FILTER (slot = 13) AS annual_cell
    FROM header_positions GROUP BY ALL
)
SELECT file_id, kind, coalesce(n_lines, 0) AS line_count,
       CASE WHEN n_lines IS NULL THEN 'missing' WHEN NOT has_header THEN 'no_header'
            WHEN len(slots) = 13 THEN 'ok' ELSE 'incomplete' END AS status,
       CASE WHEN has_header THEN [m::INT FOR m IN range(1, 13) IF NOT list_contains(coalesce(slots, []), m)] END
           AS missing_months,
       annual_cell
FROM bulletin_files LEFT JOIN lengths USING (file_id) LEFT JOIN layouts USING (file_id)
WHERE kind IN ('annual', 'classes')
