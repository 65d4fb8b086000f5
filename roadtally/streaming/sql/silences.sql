-- Spans of more than 45 days without a message from a station.
-- job: stream_silent_stations
WITH spans AS (
    SELECT station_id, issued_at AS silent_from,
           lead(issued_at) OVER (PARTITION BY station_id ORDER BY issued_at) AS silent_until,
           epoch_us(coalesce(silent_until, max(issued_at) OVER ())) - epoch_us(issued_at) AS micros
    FROM (SELECT DISTINCT station_id, issued_at FROM monthly_feed)
)
SELECT station_id, silent_from, silent_until, (micros // 86400000000)::INT AS silent_days
FROM spans
WHERE micros > 45 * 86400000000
