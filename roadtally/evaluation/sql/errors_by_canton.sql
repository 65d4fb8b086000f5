-- Mean percentage errors per model version, target and canton.
-- job: forecast_error_by_canton
-- uses: scored_forecasts
SELECT model_version, target, canton, count(*) AS n_stations, avg(error) AS mape,
       CASE WHEN mape < 10 THEN 'green' WHEN mape < 20 THEN 'orange' ELSE 'red' END AS band
FROM scored_forecasts
WHERE canton IS NOT NULL
GROUP BY model_version, target, canton
