-- Stations with missing months.
-- job: dq_incomplete_stations
-- uses: station_dimension
SELECT station_id, station_name, canton, road, has_winter_closing, months_with_data,
       12 - months_with_data AS months_missing,
       CASE WHEN months_missing >= 6 THEN 'Major closure (≥6 months missing)'
            WHEN months_missing >= 3 THEN 'Partial closure (3-5 months missing)'
            ELSE 'Minor gap (1-2 months missing)' END AS closure_category
FROM station_dimension
WHERE months_missing > 0
