-- Errors against the growth projection in four-week windows. Weeks are counted from the epoch, a Thursday.
-- job: stream_projection_monitor
-- uses: station_months
WITH errors AS (
    SELECT canton, 100 * abs((adt_value - 1.008 * adt) / adt_value) AS error,
           floor(epoch_us(issued_at) / 604800000000) - unnest(range(4)) AS week
    FROM (SELECT DISTINCT * FROM monthly_feed) JOIN station_months USING (station_id, month_num)
    WHERE metric_type = 'ADT' AND traffic_year = 2026 AND adt_value <> 0 AND adt IS NOT NULL
)
SELECT to_timestamp(week * 604800) AS window_start, canton, count(*) AS n_messages, avg(error) AS mape,
       max(error) AS max_error, avg(error) > 25 AS alert
FROM errors
GROUP BY ALL
