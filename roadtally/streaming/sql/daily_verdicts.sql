-- Distinct messages per UTC day of arrival and verdict.
-- job: stream_feed_validation
-- uses: stations
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
       CASE WHEN month_num < 1 OR month_num > 12 THEN 'bad_month'
            WHEN metric_type NOT IN ('ADT', 'AWT', 'ADT Tu-Th', 'ADT Sa', 'ADT Su',
                                     'ADT HV', 'ADT HGV', 'AWT HV', 'AWT HGV') THEN 'unknown_metric'
            WHEN station_id IN (SELECT station_id FROM stations) THEN 'accepted' ELSE 'unknown_station' END AS verdict,
       count(*) AS n_messages, count(*) - count(adt_value) AS n_null_values,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT * FROM monthly_feed)
GROUP BY 1, 2
