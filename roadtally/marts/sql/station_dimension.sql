-- Stations with the flags from their notes.
-- job: stage_stations
-- uses: stations
SELECT station_id, station_name, station_name_clean, canton, road, road_category, is_romandy, months_with_data,
       EXISTS (FROM station_notes n WHERE n.station_id = s.station_id) AS has_data_gaps,
       EXISTS (FROM station_notes n WHERE n.station_id = s.station_id AND contains(lower(notes), 'winter'))
           AS has_winter_closing,
       EXISTS (FROM station_notes n WHERE n.station_id = s.station_id AND contains(lower(notes), 'estimated'))
           AS has_estimated_months,
       annual_avg AS annual_adt
FROM stations s
