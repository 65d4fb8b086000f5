-- Each station's first nine months as known on forecast day and as known in the end.
-- job: features_as_of_cutoff
WITH months AS (
    SELECT station_id, month_num,
           last(adt_value ORDER BY issued_at, reading_id) FILTER (received_at < TIMESTAMPTZ '2026-10-10 00:00:00+00')
               AS early,
           last(adt_value ORDER BY issued_at, reading_id) AS final
    FROM monthly_feed
    WHERE metric_type = 'ADT' AND traffic_year = 2026 AND month_num BETWEEN 1 AND 9
    GROUP BY ALL
)
SELECT station_id, count(early)::INT AS months_early, avg(early) AS mean_early, count(early) >= 7 AS usable_early,
       count(final)::INT AS months_final, avg(final) AS mean_final,
       count(*) FILTER (early IS DISTINCT FROM final)::INT AS months_changed
FROM months
GROUP BY station_id
