-- The monthly readings of the VD stations.
-- job: canton_station_months
-- uses: station_months
SELECT station_id, station_name, road, month_num, month_name, round(adt) AS adt_value
FROM station_months
WHERE canton = 'VD'
