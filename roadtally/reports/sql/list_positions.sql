-- The place of every record in the lists for people.
-- job: ordered_report_files
-- uses: canton_summary, missing_by_canton, missing_by_month, incomplete_stations, flagged_stations
-- uses: region_inventory, busiest_canton_stations, training_sufficiency
SELECT 'region_summary' AS list_name, row_number() OVER (ORDER BY romandy_traffic_rank, canton) AS list_position,
       canton AS row_key
FROM canton_summary
UNION ALL
SELECT 'dq_missing_by_canton', row_number() OVER (ORDER BY pct_missing DESC, canton), canton FROM missing_by_canton
UNION ALL
SELECT 'dq_missing_by_month', row_number() OVER (ORDER BY month_num), month_num::VARCHAR FROM missing_by_month
UNION ALL
SELECT 'dq_incomplete_stations', row_number() OVER (ORDER BY months_with_data, station_id), station_id::VARCHAR
FROM incomplete_stations
UNION ALL
SELECT 'dq_flagged_stations', row_number() OVER (ORDER BY canton, station_name, station_id), station_id::VARCHAR
FROM flagged_stations
UNION ALL
SELECT 'dq_region_inventory', row_number() OVER (ORDER BY n_stations DESC, canton), canton FROM region_inventory
UNION ALL
SELECT 'dq_top_canton_stations', row_number() OVER (ORDER BY annual_adt DESC, station_id), station_id::VARCHAR
FROM busiest_canton_stations
UNION ALL
SELECT 'dq_training_sufficiency', row_number() OVER (ORDER BY pct_usable, canton), canton FROM training_sufficiency
