-- Rows and stations of the three raw tables after a load.
-- job: load_raw_layer
-- uses: parsed_lines, note_rows
SELECT count(*) FILTER (kind = 'annual') AS annual_rows,
       count(*) FILTER (kind = 'classes') AS class_rows,
       (SELECT count(*) FROM note_rows) AS note_rows,
       count(DISTINCT station_id) FILTER (kind = 'annual') AS total_stations,
       count(DISTINCT station_id) FILTER (kind = 'annual' AND canton IN ('VD', 'GE', 'NE', 'FR', 'JU', 'VS'))
           AS romandy_stations,
       count(DISTINCT station_id) FILTER (kind = 'annual' AND metric_type = 'ADT' AND n_months = 12)
           AS gap_free_stations,
       (SELECT count(DISTINCT station_id) FROM note_rows) AS noted_stations
FROM (SELECT *, list_count([*COLUMNS('^adt_\d\d$')]) AS n_months FROM parsed_lines)
