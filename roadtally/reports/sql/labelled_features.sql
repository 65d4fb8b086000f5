-- The feature matrix for dashboards.
-- job: export_traffic_features
-- uses: feature_matrix, canton_labels
SELECT station_id, station_name, canton, if(place <= 11, label, canton) AS canton_display, road, road_category,
       is_romandy, months_with_data, COLUMNS('^adt_'), COLUMNS('_ratio$|^hgv_|^mean_')
FROM feature_matrix LEFT JOIN canton_labels USING (canton)
