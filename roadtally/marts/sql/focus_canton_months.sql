-- Each month of the VD stations against the station's year.
-- job: canton_deep_dive
-- uses: main_rows, station_months
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY station_id ORDER BY adt DESC NULLS LAST) AS place,
           (SELECT m[month_num] FROM main_rows r WHERE r.station_id = s.station_id AND metric_type = 'ADT Tu-Th')
               AS mid,
           (SELECT m[month_num] FROM main_rows r WHERE r.station_id = s.station_id AND metric_type = 'ADT Sa') AS sat,
           (SELECT m[month_num] FROM main_rows r WHERE r.station_id = s.station_id AND metric_type = 'ADT Su') AS sun,
           (SELECT m FROM main_rows r WHERE r.station_id = s.station_id AND metric_type = 'ADT') AS year
    FROM station_months s
    WHERE canton = 'VD'
)
SELECT station_id, station_name, road, month_num, month_name, quarter, season,
       round(adt) AS adt_value,
       round(list_avg(year)) AS station_year_avg,
       round(list_avg(year[greatest(month_num - 1, 1):month_num + 1])) AS rolling_3mo_avg_adt,
       round(adt - list_avg(year)) AS deviation_from_annual_avg,
       round(1000 * (adt * list_count(year) - list_sum(year)) / nullif(list_sum(year), 0)) / 10
           AS pct_deviation_from_avg,
       place AS month_busy_rank,
       round(mid) AS adt_tue_thu, round(sat) AS adt_saturday, round(sun) AS adt_sunday,
       round(100 * mid / nullif(sun, 0)) / 100 AS tue_thu_vs_sunday_ratio,
       list_max(year) AS peak_adt, list_min(year) AS trough_adt,
       max(if(place = 1, month_name, NULL)) OVER (PARTITION BY station_id) AS peak_month,
       max(if(place = 12, month_name, NULL)) OVER (PARTITION BY station_id) AS trough_month,
       round(100 * peak_adt / nullif(trough_adt, 0)) / 100 AS peak_to_trough_ratio,
       round(list_stddev_samp(year) / nullif(list_avg(year), 0), 3) AS cv_seasonality,
       CASE WHEN cv_seasonality < 0.08 THEN 'Urban Commuter — flat seasonal pattern'
            WHEN cv_seasonality < 0.15 THEN 'Mixed Urban/Tourist — moderate variation'
            WHEN cv_seasonality < 0.25 THEN 'Tourist — strong summer peak'
            ELSE 'Alpine/Seasonal — extreme seasonal swings' END AS route_type_classification
FROM ranked
