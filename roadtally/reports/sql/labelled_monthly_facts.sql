-- The fact table for dashboards.
-- job: export_monthly_traffic
-- uses: monthly_facts, canton_labels
WITH metric_labels (metric_type, metric_display) AS (
    VALUES ('ADT', 'Average Daily Traffic (all days)'), ('AWT', 'Average Weekday Traffic (Mon–Fri)'),
           ('ADT Tu-Th', 'Average Traffic (Tue–Thu)'), ('ADT Sa', 'Average Saturday Traffic'),
           ('ADT Su', 'Average Sunday Traffic'), ('ADT HV', 'Heavy Vehicles (all days)'),
           ('ADT HGV', 'Heavy Goods Vehicles (trucks)'), ('AWT HV', 'Heavy Vehicles (weekdays)'),
           ('AWT HGV', 'Heavy Goods Vehicles (weekdays)')
)
SELECT station_id, station_name, canton AS canton_code, coalesce(label, canton) AS canton_display, road, road_category,
       is_romandy, make_date(2025, month_num, 1)::VARCHAR AS traffic_date, month_num, month_name, quarter, season,
       metric_type, metric_display, round(adt_value) AS adt_value,
       if(adt_value IS NULL, 'Missing', 'Present') AS data_status, months_with_data
FROM monthly_facts JOIN metric_labels USING (metric_type) LEFT JOIN canton_labels USING (canton)
