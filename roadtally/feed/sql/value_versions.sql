-- The versions of every monthly value in the feed.
-- job: feed_revision_history
WITH kept AS (
    SELECT * FROM monthly_feed
    WHERE month_num BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY station_id, metric_type, traffic_year, month_num, issued_at
                               ORDER BY reading_id DESC) = 1
), changes AS (
    SELECT * FROM kept
    WINDOW history AS (PARTITION BY station_id, metric_type, traffic_year, month_num ORDER BY issued_at)
    QUALIFY row_number() OVER history = 1 OR lag(adt_value) OVER history IS DISTINCT FROM adt_value
)
SELECT station_id, metric_type, traffic_year, month_num, row_number() OVER versions AS version_no, adt_value,
       reading_id,
       issued_at AS valid_from, lead(issued_at) OVER versions AS valid_until, valid_until IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY station_id, metric_type, traffic_year, month_num ORDER BY issued_at)
