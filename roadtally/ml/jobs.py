"""Machine learning jobs that run on the ``annual_results`` table of a data directory."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from roadtally.domain import BOOSTING, FOREST, LINEAR
from roadtally.marts import tables
from roadtally.marts.features import FEATURE_COLUMNS, TARGETS, feature_matrix
from roadtally.ml import (
    approval,
    baselines,
    next_year,
    prediction,
    preparation,
    search,
    training,
    volume,
)
from roadtally.ml.bundle import Bundle
from roadtally.settings import DEFAULTS, Thresholds
from roadtally.sources.frames import create_small_dataframe
from roadtally.sources.scratch import materialize_as_table, materialize
from roadtally.sources.tables import read_table
from roadtally.sources.warehouse import Warehouse

FEATURE_STATISTICS_TABLE = "ml.input_statistics"
DEFAULT_MODEL_TABLES = {
    LINEAR: "ml.linear_models",
    FOREST: "ml.forest_models",
    BOOSTING: "ml.boosted_models",
}
TUNED_MODEL_TABLES = {FOREST: "ml.tuned_forest", BOOSTING: "ml.tuned_boosting"}

_TRIALS_SCHEMA = (
    "model_type string, draw int, n_estimators int, max_depth int, min_samples_leaf int, max_features string, "
    "learning_rate double, subsample double, cv_mae double, is_best boolean"
)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(feature_matrix(read_table(spark, data_dir, "annual_results")))


def train_models(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    draws: int = DEFAULTS.draws,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Train and tune three regressors per target month, log every run and save the best model for each month."""
    warehouse = tables.open_prepared_warehouse(
        spark, data_dir, destination, tables.build_features
    )
    return training.Trainer(warehouse, seed).train(draws).drop("run_id")


def train_and_reload_runs(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Compare the three model types without tuning, log every run with its model, and forecast from the logged runs."""
    warehouse = tables.open_prepared_warehouse(
        spark, data_dir, destination, tables.build_features
    )
    return training.logged_forecasts(
        warehouse, training.Trainer(warehouse).train(None, compare_families=True)
    )


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    thresholds: Thresholds = DEFAULTS.thresholds,
) -> DataFrame:
    """Approve or reject the saved models using the four quality gates. A standalone run uses the linear baseline."""
    return approval.evaluate(
        tables.open_prepared_warehouse(
            spark, data_dir, destination, training.prepare_baseline
        ),
        thresholds,
    )


def retrain_on_gate_failure(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    draws: int = DEFAULTS.draws,
    thresholds: Thresholds = DEFAULTS.thresholds,
) -> DataFrame:
    """Train and check the quality gates. If any fails, retrain once with twice the search budget and check again."""
    warehouse = tables.open_prepared_warehouse(
        spark, data_dir, destination, tables.build_features
    )
    return approval.train_with_retry(warehouse, draws, thresholds)


def predict_traffic(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    growth_rate: float = DEFAULTS.growth_rate,
) -> DataFrame:
    """Publish the saved models' forecasts for every usable station. A standalone run uses the linear baseline."""
    warehouse = tables.open_prepared_warehouse(
        spark, data_dir, destination, training.prepare_baseline
    )
    return prediction.write_predictions(warehouse, growth_rate)


def next_year_backtest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    growth_rate: float = DEFAULTS.growth_rate,
    thresholds: Thresholds = DEFAULTS.thresholds,
) -> DataFrame:
    """Backtest the saved models and fixed growth on the feed's Q4 actuals. A standalone run uses the linear baseline."""
    warehouse = tables.open_prepared_warehouse(
        spark, data_dir, destination, training.prepare_baseline
    )
    return next_year.run_backtest(
        warehouse, read_table(spark, data_dir, "monthly_feed"), growth_rate, thresholds
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Measure each feature's distribution drift between the training data and the live feed."""
    feed = read_table(spark, data_dir, "monthly_feed")
    return next_year.write_drift_report(
        Warehouse.open(spark, destination, data_dir), feed
    )


def impute_and_scale_features(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Impute missing features with the median and standardise them, saving the statistics for use on new data."""
    features = _load_features(spark, data_dir)
    statistics = Warehouse.open(spark, destination).publish(
        FEATURE_STATISTICS_TABLE, preparation.input_statistics(features)
    )
    return preparation.standardise_features(features, statistics)


def _fit_and_forecast(
    spark: SparkSession, data_dir: str, destination: str | None, model_type: str
) -> DataFrame:
    """Fit and save the models of one type, then reload them and forecast."""
    features = _load_features(spark, data_dir)
    warehouse = Warehouse.open(spark, destination)
    baselines.fit_bundles(features, [model_type])[model_type].save(
        warehouse, DEFAULT_MODEL_TABLES[model_type]
    )
    return Bundle.load(warehouse, DEFAULT_MODEL_TABLES[model_type]).forecasts(features)


def linear_forecast(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Fit and save the linear baseline for each target month, and forecast every usable station."""
    return _fit_and_forecast(spark, data_dir, destination, LINEAR)


def forest_forecast(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Fit and save an untuned random forest for each target month, and forecast every usable station."""
    return _fit_and_forecast(spark, data_dir, destination, FOREST)


def boosted_forecast(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Fit and save untuned gradient-boosted trees for each target month, and forecast every usable station."""
    return _fit_and_forecast(spark, data_dir, destination, BOOSTING)


def random_search_cv(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    target: str = TARGETS[0],
    draws: int = DEFAULTS.draws,
) -> DataFrame:
    """Tune forest and boosting models for one target by cross-validated random search; refit and save the best of each."""
    if target not in TARGETS:
        raise ValueError(f"target must be one of {', '.join(TARGETS)}, not {target!r}")
    features = _load_features(spark, data_dir)
    tuner = search.Search(
        features, preparation.build_target_samples(features, [target])
    )
    trials = tuner.trials(draws)
    best_models = tuner.refit(search.winners(trials))
    warehouse = Warehouse.open(spark, destination)
    for trial, model in best_models.items():
        scores = {"cv_mae": trial.cv_mae, "params": trial.settings.as_params()}
        Bundle({target: model}, {target: scores}).save(
            warehouse, TUNED_MODEL_TABLES[trial.model_type]
        )
    records = (
        vars(trial) | asdict(trial.settings) | {"is_best": trial in best_models}
        for trial in trials
    )
    return create_small_dataframe(spark, records, _TRIALS_SCHEMA)


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear baseline's out-of-sample errors per fold, since the training scores are in-sample."""
    return baselines.cross_validate_linear(_load_features(spark, data_dir))


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three model types on a 20% holdout set of stations and flag the best overall."""
    features = feature_matrix(read_table(spark, data_dir, "annual_results"))
    return baselines.holdout_comparison(
        materialize_as_table(features.select("station_id", *FEATURE_COLUMNS, *TARGETS))
    )


def feature_importance(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Rank the features by their importance in the October random forest, and write the ranking as CSV."""
    target = training.IMPORTANCE_TARGET
    forest_bundle = baselines.fit_bundles(
        _load_features(spark, data_dir), [FOREST], [target]
    )[FOREST]
    return training.write_importances(
        Warehouse.open(spark, destination), forest_bundle.models.get(target)
    )


def volume_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stations into low, medium and high fourth-quarter traffic from their first nine months."""
    return volume.predict_volume_classes(_load_features(spark, data_dir))
