-- Each valid note once for every day of the bulletin year that it covers.
-- uses: valid_notes
SELECT station_id, winter, estimated,
       unnest(generate_series(greatest(starts, DATE '2025-01-01'), least(ends, DATE '2025-12-31'), INTERVAL 1 DAY))
           AS day
FROM valid_notes
