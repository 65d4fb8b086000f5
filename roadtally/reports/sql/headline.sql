-- The headline figures of the historical report.
-- job: historical_report
-- uses: stations, station_months
SELECT count(*) AS total_stations, max(annual_avg) AS peak_adt,
       first(station_name ORDER BY annual_avg DESC NULLS LAST, station_id) AS peak_station_name,
       (SELECT annual_avg FROM stations WHERE station_id = 64) AS focus_station_adt,
       coalesce((SELECT first(month_name) FROM station_months WHERE is_romandy AND adt IS NOT NULL
                 GROUP BY month_num ORDER BY avg(adt) DESC, month_num LIMIT 1), 'July') AS peak_month
FROM stations
WHERE is_romandy
