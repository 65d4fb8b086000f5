-- Heavy-vehicle shares per station, from the main bulletin where it has the metric and else from the class bulletin.
-- job: heavy_vehicle_features
-- uses: main_rows, class_rows, stations
WITH heavy AS (
    SELECT station_id, metric_type, m FROM main_rows
    UNION ALL
    SELECT station_id, metric_type, m FROM class_rows ANTI JOIN main_rows USING (station_id, metric_type)
)
SELECT s.station_id, canton,
       round(10000 * hv.m[1] / nullif(s.m[1], 0)) / 100 AS hv_pct_jan,
       round(10000 * hv.m[7] / nullif(s.m[7], 0)) / 100 AS hv_pct_jul,
       round(10000 * hgv.m[1] / nullif(s.m[1], 0)) / 100 AS hgv_pct_jan,
       round(10000 * hgv.m[7] / nullif(s.m[7], 0)) / 100 AS hgv_pct_jul,
       CASE WHEN hgv_pct_jul < 3 THEN 'Commuter road' WHEN hgv_pct_jul <= 15 THEN 'Mixed'
            WHEN hgv_pct_jul > 15 THEN 'Freight corridor' END AS freight_class
FROM stations s
LEFT JOIN heavy hv ON hv.station_id = s.station_id AND hv.metric_type = 'ADT HV'
LEFT JOIN heavy hgv ON hgv.station_id = s.station_id AND hgv.metric_type = 'ADT HGV'
