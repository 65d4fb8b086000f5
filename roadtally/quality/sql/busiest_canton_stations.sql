-- The ten busiest VD stations.
-- job: dq_top_canton_stations
-- uses: station_dimension
SELECT station_id, station_name, canton, road, road_category, annual_adt, months_with_data, COLUMNS('^has_')
FROM station_dimension
WHERE canton = 'VD'
QUALIFY row_number() OVER (ORDER BY annual_adt DESC NULLS LAST, station_id) <= 10
