-- The fact table after the feed's corrections.
-- job: merge_feed_corrections
-- uses: monthly_facts, current_values
WITH merged AS (
    SELECT station_id, metric_type, month_num, if(reading_id IS NULL, f.adt_value, c.adt_value) AS adt_value,
           f.adt_value AS previous_value, reading_id
    FROM monthly_facts f
    LEFT JOIN (FROM current_values WHERE traffic_year = 2025) c USING (station_id, metric_type, month_num)
)
SELECT *, count(adt_value) FILTER (metric_type = 'ADT') OVER (PARTITION BY station_id)::INT AS months_with_data
FROM merged
