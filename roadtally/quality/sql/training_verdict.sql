-- Whether the network gives enough to train on.
-- job: data_quality_report
-- uses: stations
SELECT count(*) AS total_stations,
       count(*) FILTER (is_romandy) AS romandy_stations,
       count(*) FILTER (months_with_data = 12) AS stations_complete_data,
       count(*) FILTER (months_with_data >= 7) AS stations_ml_usable,
       round(1000 * stations_ml_usable / nullif(total_stations, 0)) / 10 AS pct_ml_usable,
       round(avg(annual_avg) FILTER (is_romandy)) AS avg_romandy_adt,
       first(station_name ORDER BY annual_avg DESC NULLS LAST, station_id) FILTER (canton = 'VD')
           AS highest_traffic_station
FROM stations
