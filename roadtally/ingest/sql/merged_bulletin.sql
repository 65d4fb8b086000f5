-- The main bulletin with the newest delivered row of each station and metric upserted.
-- job: merge_bulletin_deliveries
-- uses: parsed_lines
WITH stored AS (
    SELECT DISTINCT * FROM annual_results
), winners AS (
    SELECT * FROM parsed_lines
    WHERE kind = 'annual'
    QUALIFY row_number() OVER (PARTITION BY station_id, metric_type ORDER BY (delivered_at, file_id, line_no) DESC) = 1
)
SELECT *, 'kept' AS merge_action, NULL::BIGINT AS source_file_id
FROM stored ANTI JOIN winners USING (station_id, metric_type)
UNION ALL
SELECT w.* EXCLUDE (file_id, line_no, office, delivered_at, kind), if(s.station_id IS NULL, 'inserted', 'updated'),
       file_id
FROM winners w LEFT JOIN stored s ON s.station_id = w.station_id AND s.metric_type = w.metric_type
