-- Stations that have any note.
-- job: dq_flagged_stations
-- uses: station_dimension
SELECT station_id, station_name, canton, has_estimated_months, has_data_gaps
FROM station_dimension SEMI JOIN station_notes USING (station_id)
