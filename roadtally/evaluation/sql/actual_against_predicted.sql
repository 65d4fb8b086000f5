-- Every scored forecast, with the three largest misses ranked and labelled.
-- job: forecast_scatter
-- uses: scored_forecasts, largest_misses
SELECT model_version, target, station_id, s.actual, s.predicted, residual, error_rank, m.station_name AS label
FROM scored_forecasts s LEFT JOIN largest_misses m USING (model_version, target, station_id)
