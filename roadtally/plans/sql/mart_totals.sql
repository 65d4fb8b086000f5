-- Control totals of the staging tables and marts.
-- uses: station_dimension, monthly_facts, feature_matrix, focus_canton_months, canton_summary
SELECT 'stage_stations' AS table_name, count(*) AS row_count, sum(annual_adt) AS check_sum FROM station_dimension
UNION ALL SELECT 'stage_monthly_traffic', count(*), sum(adt_value) FROM monthly_facts
UNION ALL SELECT 'traffic_features', count(*), sum(mean_adt_jan_sep) FROM feature_matrix
UNION ALL SELECT 'canton_deep_dive', count(*), sum(rolling_3mo_avg_adt) FROM focus_canton_months
UNION ALL SELECT 'region_summary', count(*), sum(canton_avg_adt) FROM canton_summary
