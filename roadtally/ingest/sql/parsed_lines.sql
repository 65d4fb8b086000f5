-- A row for each bulletin line with a metric and a valid station number, with where it came from.
-- uses: bulletin_values
WITH lines AS (
    SELECT file_id, line_no, office, delivered_at, kind, station_id, station_name, canton, road, metric_type,
           list(reading ORDER BY slot) AS v
    FROM bulletin_values
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (v),
       v[1] AS adt_01, v[2] AS adt_02, v[3] AS adt_03, v[4] AS adt_04, v[5] AS adt_05, v[6] AS adt_06,
       v[7] AS adt_07, v[8] AS adt_08, v[9] AS adt_09, v[10] AS adt_10, v[11] AS adt_11, v[12] AS adt_12,
       v[13] AS annual_avg
FROM lines
