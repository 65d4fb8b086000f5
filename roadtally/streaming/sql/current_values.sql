-- The newest message of every monthly value.
-- job: stream_feed_upsert
SELECT station_id, metric_type, traffic_year, month_num, reading_id, adt_value, issued_at,
       count(*) OVER same AS n_messages
FROM (SELECT DISTINCT * FROM monthly_feed)
WHERE month_num BETWEEN 1 AND 12
WINDOW same AS (PARTITION BY station_id, metric_type, traffic_year, month_num)
QUALIFY row_number() OVER (same ORDER BY issued_at DESC, reading_id DESC) = 1
