-- The newest row of each kind, station and metric, and the number of files that list it.
-- job: stream_bulletin_ingest
-- uses: parsed_lines
SELECT kind, station_id, metric_type, station_name, canton, road, COLUMNS('^adt_'), annual_avg, file_id,
       count(DISTINCT file_id) OVER same AS n_files
FROM parsed_lines
WINDOW same AS (PARTITION BY kind, station_id, metric_type)
QUALIFY row_number() OVER (same ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
