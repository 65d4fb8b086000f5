-- Cross-validated errors by parameter value.
-- job: hyperparameter_leaderboard
WITH entries AS (
    SELECT DISTINCT run_id, model_type, target, cv_mae, unnest(params) AS entry
    FROM training_runs
    WHERE status = 'FINISHED' AND cv_mae IS NOT NULL
)
SELECT model_type, target, entry.name AS param_name, entry.value AS param_value, count(*) AS n_runs,
       avg(cv_mae) AS mean_cv_mae, min(cv_mae) AS best_cv_mae, first(run_id ORDER BY cv_mae, run_id) AS best_run_id
FROM entries
WHERE entry.name IS NOT NULL AND entry.value IS NOT NULL
GROUP BY ALL
