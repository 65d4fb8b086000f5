-- The distinct rows of the main bulletin, with the months as the list m.
SELECT DISTINCT station_id, station_name, canton, road, metric_type, annual_avg, [*COLUMNS('^adt_\d\d$')] AS m
FROM annual_results
