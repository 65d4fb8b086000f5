-- The station dimension for dashboards.
-- job: export_stations
-- uses: stations, canton_labels
SELECT station_id, station_name, station_name_clean, canton AS canton_code,
       if(place <= 13, label, canton) AS canton_display,
       road, road_category, is_romandy, months_with_data, annual_avg AS annual_adt_2025
FROM stations LEFT JOIN canton_labels USING (canton)
