-- The three largest absolute errors of each model version and target.
-- job: worst_forecasts
-- uses: scored_forecasts
SELECT model_version, target,
       row_number() OVER (PARTITION BY model_version, target ORDER BY abs(residual) DESC, station_id)::INT
           AS error_rank,
       station_id, station_name, actual, predicted, abs(residual) AS abs_error
FROM scored_forecasts
QUALIFY error_rank <= 3
