-- Each canton's months over its stations' current values.
-- job: stream_canton_monthly
-- uses: current_values, stations
SELECT canton, month_num, count(adt_value) AS n_present, count(*) - count(adt_value) AS n_missing,
       avg(adt_value) AS avg_adt, max(adt_value) AS max_adt
FROM current_values JOIN stations USING (station_id)
WHERE metric_type = 'ADT' AND traffic_year = 2026
GROUP BY ALL
