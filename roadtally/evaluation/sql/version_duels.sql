-- Each pair of model versions on the stations that both have forecast.
-- job: model_version_comparison
-- uses: scored_forecasts
SELECT target, a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_stations,
       avg(abs(a.residual)) AS mae_a, avg(abs(b.residual)) AS mae_b,
       count(*) FILTER (abs(a.residual) < abs(b.residual)) AS wins_a,
       count(*) FILTER (abs(a.residual) > abs(b.residual)) AS wins_b,
       n_stations - wins_a - wins_b AS n_ties
FROM scored_forecasts a JOIN scored_forecasts b USING (target, station_id)
WHERE a.model_version < b.model_version
GROUP BY 1, 2, 3
