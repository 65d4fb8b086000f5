-- Twenty equal bins over the residuals of each model version and target.
-- job: residual_histogram
-- uses: scored_forecasts
WITH ranges AS (
    SELECT model_version, target, if(count(DISTINCT residual) = 1, 0.5, 0) AS margin, min(residual) - margin AS low,
           max(residual) + margin AS high, avg(residual) AS mean_residual
    FROM scored_forecasts
    GROUP BY model_version, target
)
SELECT model_version, target, bin_no, low + (high - low) * (bin_no - 1) / 20 AS bin_low,
       low + (high - low) * bin_no / 20 AS bin_high,
       (SELECT count(*) FROM scored_forecasts s
        WHERE s.model_version = b.model_version AND s.target = b.target
          AND 20 * (residual - low) >= (high - low) * (bin_no - 1)
          AND (20 * (residual - low) < (high - low) * bin_no OR bin_no = 20)) AS n_stations,
       mean_residual
FROM (SELECT *, unnest(range(1, 21))::INT AS bin_no FROM ranges) b
