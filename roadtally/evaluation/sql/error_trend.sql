-- Each run's error against the earlier runs of its target and model type.
-- job: run_metric_trend
SELECT run_id, target, model_type, mae, lag(mae) OVER history AS previous_mae,
       mae - lag(mae) OVER history AS mae_change,
       min(mae) OVER history AS best_mae_so_far,
       (mae >= min(mae) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE AS is_record
FROM training_runs
WHERE status = 'FINISHED' AND mae IS NOT NULL
WINDOW history AS (PARTITION BY target, model_type ORDER BY started_at, run_id)
