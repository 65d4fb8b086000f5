-- Each canton's stations by route type.
-- job: route_type_mix
-- uses: stations
SELECT canton,
       CASE WHEN cv < 0.08 THEN 'Urban Commuter' WHEN cv < 0.15 THEN 'Mixed Urban/Tourist'
            WHEN cv < 0.25 THEN 'Tourist' ELSE 'Alpine/Seasonal' END AS route_type,
       count(*) AS n_stations, count(*) - count(cv) AS n_without_cv,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY canton) AS pct_of_canton,
       first(station_id ORDER BY annual_avg DESC NULLS LAST, station_id) AS busiest_station_id
FROM (SELECT *, round(list_stddev_samp(m) / nullif(list_avg(m), 0), 3) AS cv FROM stations)
GROUP BY canton, route_type
