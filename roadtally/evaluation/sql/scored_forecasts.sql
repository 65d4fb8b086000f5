-- The distinct past forecasts that can be scored, with their residual and percentage error.
SELECT DISTINCT *, actual - predicted AS residual, 100 * abs(actual - predicted) / nullif(abs(actual), 0) AS error
FROM past_forecasts
WHERE actual - predicted IS NOT NULL
