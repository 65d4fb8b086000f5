-- A row per station, published metric and month.
-- job: stage_monthly_traffic
-- uses: main_rows, station_months
SELECT station_id, r.station_name, r.canton, r.road, metric_type, road_category, is_romandy, months_with_data,
       month_num, month_name, quarter, season, r.m[month_num] AS adt_value
FROM main_rows r JOIN station_months USING (station_id)
WHERE metric_type IN ('ADT', 'AWT', 'ADT Tu-Th', 'ADT Sa', 'ADT Su', 'ADT HV', 'ADT HGV', 'AWT HV', 'AWT HGV')
