-- Model inputs and targets of the usable stations. Ratios are scaled before dividing so that halves are exact.
-- job: traffic_features
-- uses: main_rows, stations
WITH usable AS (
    SELECT *, m[1:9] AS known,
           (SELECT r.m[7] FROM main_rows r WHERE r.station_id = s.station_id AND metric_type = 'AWT') AS awt,
           (SELECT r.m[7] FROM main_rows r WHERE r.station_id = s.station_id AND metric_type = 'ADT HGV') AS hgv
    FROM stations s
    WHERE list_count(m[1:9]) >= 7
)
SELECT station_id, station_name, canton, road,
       m[1] AS adt_jan, m[2] AS adt_feb, m[3] AS adt_mar, m[4] AS adt_apr, m[5] AS adt_may, m[6] AS adt_jun,
       m[7] AS adt_jul, m[8] AS adt_aug, m[9] AS adt_sep,
       round(1000 * coalesce(m[7], 0) / nullif(m[1], 0)) / 1000 AS summer_peak_ratio,
       round(1000 * coalesce(awt, 0) / nullif(m[7], 0)) / 1000 AS weekday_weekend_ratio,
       round(10000 * coalesce(hgv, 0) / nullif(m[7], 0)) / 100 AS hgv_pct_jul,
       round(1000 * coalesce(m[1], 0) * list_count(known) / nullif(list_sum(known), 0)) / 1000
           AS winter_depression_ratio,
       list_avg(known) AS mean_adt_jan_sep,
       coalesce(list_position(split('VD GE NE FR JU VS BE AG ZH LU BS BL SG GR TI SO TG SH', ' '), canton), 0)
           AS canton_code,
       (road_category = 'Motorway')::INT AS road_type_code, is_romandy::INT AS is_romandy_int,
       m[10] AS adt_oct, m[11] AS adt_nov, m[12] AS adt_dec, road_category, is_romandy, months_with_data,
       list_max([coalesce(x, 0) FOR x IN known]) AS peak_month_adt,
       list_min([coalesce(x, 999999) FOR x IN known]) AS trough_month_adt
FROM usable
