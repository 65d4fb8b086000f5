-- The winning run of each session and target.
-- job: best_run_per_target
SELECT session_id, target, run_id, model_type, mae, rmse, r2, count(*) OVER rivals AS n_candidates
FROM training_runs
WHERE status = 'FINISHED' AND r2 IS NOT NULL
WINDOW rivals AS (PARTITION BY session_id, target)
QUALIFY 1 = row_number() OVER (
    rivals ORDER BY r2 DESC, list_position(['LinearRegression', 'RandomForest', 'GradientBoosting'], model_type), run_id
)
