-- Every model input filled with its median and scaled to mean 0 and variance 1.
-- job: impute_and_scale_features
-- uses: feature_matrix
WITH inputs AS (
    SELECT station_id, COLUMNS('^adt_(jan|feb|mar|apr|may|jun|jul|aug|sep)$|_ratio$|^hgv_|^mean_|_code$|_int$')::DOUBLE
    FROM feature_matrix
), filled AS (
    SELECT station_id, feature, x IS NULL AS was_missing,
           coalesce(x, median(x) OVER (PARTITION BY feature)) AS filled_value
    FROM inputs UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE station_id)))
)
SELECT *,
       CASE WHEN min(filled_value) OVER same = max(filled_value) OVER same THEN 0
            ELSE (filled_value - avg(filled_value) OVER same) / stddev_pop(filled_value) OVER same END AS scaled_value
FROM filled
WHERE filled_value IS NOT NULL
WINDOW same AS (PARTITION BY feature)
