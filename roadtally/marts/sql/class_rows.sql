-- The distinct rows of the vehicle-class bulletin, with the months as the list m.
SELECT DISTINCT station_id, road, metric_type, [*COLUMNS('^adt_\d\d$')] AS m FROM adtwithclasses
