-- The stations added and revised on each delivery day, and the verdict on the stations known by then.
-- job: backfill_daily_loads
-- uses: parsed_lines
WITH days AS (
    SELECT delivered_at::DATE AS run_date, count(*) AS n_files FROM bulletin_files WHERE kind = 'annual' GROUP BY ALL
), states AS (
    SELECT run_date, station_id, station_name, canton, annual_avg,
           canton IN ('VD', 'GE', 'NE', 'FR', 'JU', 'VS') AS is_romandy,
           [adt_01, adt_02, adt_03, adt_04, adt_05, adt_06, adt_07, adt_08, adt_09, adt_10, adt_11, adt_12] AS months,
           json_array(station_name, canton, road, annual_avg, months)::VARCHAR AS content
    FROM days JOIN parsed_lines ON delivered_at::DATE <= run_date
    WHERE kind = 'annual' AND metric_type = 'ADT'
    WINDOW newest_first AS (PARTITION BY run_date, station_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC)
    QUALIFY row_number() OVER newest_first = 1
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY station_id ORDER BY run_date) AS earlier FROM states
)
SELECT run_date, n_files,
       count(station_id) FILTER (earlier IS NULL) AS stations_added,
       count(station_id) FILTER (earlier <> content) AS stations_revised,
       count(station_id) AS total_stations,
       count(*) FILTER (is_romandy) AS romandy_stations,
       count(*) FILTER (list_count(months) = 12) AS stations_complete_data,
       count(*) FILTER (list_count(months) >= 7) AS stations_ml_usable,
       round(1000 * stations_ml_usable / nullif(total_stations, 0)) / 10 AS pct_ml_usable,
       round(avg(annual_avg) FILTER (is_romandy)) AS avg_romandy_adt,
       first(station_name ORDER BY annual_avg DESC NULLS LAST, station_id) FILTER (canton = 'VD')
           AS highest_traffic_station
FROM days LEFT JOIN compared USING (run_date)
GROUP BY run_date, n_files
