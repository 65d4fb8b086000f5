-- Where each bulletin's header puts its values: slots 1 to 12 are the months, slot 13 is the yearly figure.
-- uses: delivered_cells, calendar
WITH titles AS (
    SELECT file_id, generate_subscripts(cells, 1) AS position, trim(unnest(cells), blanks) AS title
    FROM delivered_cells
    WHERE kind IN ('annual', 'classes') AND line_no = 6
), slots AS (
    SELECT file_id, position,
           CASE WHEN title LIKE 'Year%' OR regexp_full_match(title, '20[0-9]{2}') THEN 13
                WHEN lower(title) = 'mai' THEN 5
                ELSE (SELECT month_num FROM calendar
                      WHERE lower(title) IN (lower(month_name), printf('%02d', month_num)))
           END AS slot
    FROM titles
    WHERE position >= 7
)
SELECT file_id, slot, min(position)::INT AS position FROM slots WHERE slot IS NOT NULL GROUP BY ALL
