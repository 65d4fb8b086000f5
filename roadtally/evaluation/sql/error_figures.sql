-- Error figures per model version and target.
-- job: forecast_error_metrics
-- uses: scored_forecasts
SELECT model_version, target, count(*) AS n_stations, avg(abs(residual)) AS mae, sqrt(avg(residual ^ 2)) AS rmse,
       avg(residual) AS mean_residual,
       if(count(DISTINCT actual) > 1, 1 - sum(residual ^ 2) / sum((actual - mean) ^ 2), NULL) AS r2, avg(error) AS mape,
       CASE WHEN r2 > 0.85 THEN 'Good' WHEN r2 > 0.7 THEN 'Moderate' ELSE 'Poor' END AS rating
FROM (SELECT *, avg(actual) OVER (PARTITION BY model_version, target) AS mean FROM scored_forecasts)
GROUP BY model_version, target
