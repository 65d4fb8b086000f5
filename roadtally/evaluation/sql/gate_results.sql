-- The four gates of each model version and target.
-- job: forecast_quality_gates
-- uses: scored_forecasts, error_figures, errors_by_canton
WITH candidates AS (
    SELECT model_version, target, 'r2' AS gate, NULL AS subject, r2 AS figure, 0.8::DOUBLE AS threshold, 0 AS tie_break
    FROM error_figures
    UNION ALL
    SELECT model_version, target, 'mape', NULL, mape, 15, 0 FROM error_figures
    UNION ALL
    SELECT model_version, target, 'worst_canton', canton, c.mape, 25, 0
    FROM error_figures LEFT JOIN errors_by_canton c USING (model_version, target)
    UNION ALL
    SELECT model_version, target, 'worst_station', station_name, error, 50, station_id FROM scored_forecasts
), checked AS (
    SELECT model_version, target, gate, gate LIKE 'worst%' AND figure IS NULL AS vacant,
           if(vacant, 'N/A', subject) AS subject,
           if(vacant, 0, round_even(figure, if(gate = 'r2', 4, 2))) AS value, threshold,
           coalesce(if(gate = 'r2', figure >= threshold, figure <= threshold), vacant) AS gate_pass
    FROM candidates c
    QUALIFY row_number() OVER (PARTITION BY model_version, target, gate
                               ORDER BY figure DESC NULLS LAST, tie_break, c.subject) = 1
)
SELECT * EXCLUDE (vacant), bool_and(gate_pass) OVER (PARTITION BY model_version, target) AS target_pass,
       bool_and(gate_pass) OVER (PARTITION BY model_version) AS overall_pass
FROM checked
