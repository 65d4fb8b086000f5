"""Training of the three model types with default hyperparameters, and their out-of-sample evaluation."""

import math
import threading
from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.concurrency import map_concurrently
from roadtally.domain import LINEAR, MODEL_TYPES
from roadtally.evaluation.errors import error_figures
from roadtally.evaluation.runs import simplicity
from roadtally.marts.features import FEATURE_COLUMNS, TARGETS
from roadtally.ml.binned import BinnedModel
from roadtally.ml.bundle import Bundle
from roadtally.ml.linear import fit_linear
from roadtally.ml.preparation import (
    NUM_FOLDS,
    TrainingSample,
    build_fold_samples,
    build_target_samples,
)
from roadtally.ml.trees import (
    DEFAULT_TREE_SETTINGS,
    TreeModel,
    TreeSettings,
    fit_trees_on_rows,
    materialize_training_rows,
)
from roadtally.operators.reshape import union_all
from roadtally.settings import DEFAULTS
from roadtally.sources.frames import create_small_dataframe
from roadtally.sources.scratch import release_finished_shuffles

# Assigning folds by station id makes them reproducible across runs and tools. Fold 0 is also the 20% holdout set.
STATION_FOLD_SQL = f"int(pmod(station_id, {NUM_FOLDS}))"
IS_HELD_OUT_SQL = f"{STATION_FOLD_SQL} = 0"


def fit_bundles(
    features: DataFrame,
    model_types: Sequence[str],
    targets: Sequence[str] = TARGETS,
    settings: Mapping[str, TreeSettings] = DEFAULT_TREE_SETTINGS,
    seed: int = DEFAULTS.seed,
) -> dict[str, Bundle]:
    """Fit an untuned bundle per model type. Each model is trained on all stations where its target is not null."""
    return fit_bundles_from_samples(
        features, model_types, build_target_samples(features, targets), settings, seed
    )


def fit_bundles_from_samples(
    features: DataFrame,
    model_types: Sequence[str],
    samples: Mapping[str, TrainingSample],
    settings: Mapping[str, TreeSettings] = DEFAULT_TREE_SETTINGS,
    seed: int = DEFAULTS.seed,
) -> dict[str, Bundle]:
    """Fit bundles like :func:`fit_bundles`, using a precomputed training sample for each target."""
    models = {model_type: {} for model_type in model_types}
    if LINEAR in models:
        models[LINEAR] = fit_linear(features, samples)
    if samples and (
        tree_settings := {
            model_type: settings[model_type]
            for model_type in model_types
            if model_type != LINEAR
        }
    ):
        for (model_type, target), model in _fit_ensembles(
            features, samples, tree_settings, seed
        ).items():
            models[model_type][target] = model
    return {model_type: Bundle(by_target) for model_type, by_target in models.items()}


def _fit_ensembles(
    features: DataFrame,
    samples: Mapping[str, TrainingSample],
    settings: Mapping[str, TreeSettings],
    seed: int,
) -> dict[tuple[str, str], TreeModel]:
    """Fit a tree ensemble per model type and target. Models of the same target share its materialized training rows.

    Training a forest caches one value per row and tree, and leaves the histograms of all nodes in shuffle files.
    So only enough forests to saturate the cores train concurrently, and each releases its files before the next starts.
    """
    spark = features.sparkSession
    training_dfs = map_concurrently(
        spark,
        lambda target: materialize_training_rows(features, samples[target]),
        samples,
    )
    num_partitions = max(df.rdd.getNumPartitions() for df in training_dfs.values())
    forest_semaphore = threading.Semaphore(
        math.ceil(spark.sparkContext.defaultParallelism / num_partitions)
    )

    def fit(key: tuple[str, str]) -> TreeModel:
        model_type, target = key
        with nullcontext() if settings[model_type].boosted else forest_semaphore:
            model = fit_trees_on_rows(
                training_dfs[target], samples[target], settings[model_type], seed
            )
            release_finished_shuffles(spark)
        return model

    return map_concurrently(
        spark,
        fit,
        [(model_type, target) for model_type in settings for target in samples],
    )


def fit_linear_bundle(features: DataFrame) -> Bundle:
    """Fit the linear baseline for all three targets."""
    return fit_bundles(features, [LINEAR])[LINEAR]


def compare_model_errors(
    bundles: Mapping[str, Bundle], features: DataFrame
) -> DataFrame:
    """Compute error metrics per ``model_type`` and ``target``, over the stations where the target is not null."""
    scored_dfs = (
        bundle.forecasts(features).withColumn("model_type", F.lit(name))
        for name, bundle in bundles.items()
    )
    return error_figures(
        union_all(scored_dfs).filter("actual IS NOT NULL"), ["target", "model_type"]
    )


def cross_validate_linear(features: DataFrame) -> DataFrame:
    """Compute the linear baseline's errors per fold, fitting medians and coefficients on the other four folds only."""
    keys = ["target", "fold"]
    features = features.selectExpr("*", f"{STATION_FOLD_SQL} AS fold")
    samples = build_fold_samples(features, TARGETS)
    models = fit_linear(features, samples)

    def score_fold(fold: int) -> DataFrame:
        bundle = Bundle(
            {
                target: model
                for (target, model_fold), model in models.items()
                if model_fold == fold
            }
        )
        return bundle.forecasts(features.filter(f"fold = {fold}"), "fold")

    train_counts = (
        {"target": target, "fold": fold, "n_train": sample.n_rows}
        for (target, fold), sample in samples.items()
    )
    return (
        error_figures(
            union_all(map(score_fold, range(NUM_FOLDS))).filter("actual IS NOT NULL"),
            keys,
        )
        .join(
            create_small_dataframe(
                features.sparkSession,
                train_counts,
                "target string, fold int, n_train bigint",
            ),
            keys,
        )
        .selectExpr(*keys, "n_train", "n_stations AS n_test", "mae", "rmse", "r2")
    )


def holdout_comparison(
    features: DataFrame, settings: Mapping[str, TreeSettings] = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Evaluate all model types on the holdout set. The highest mean R-squared wins; ties go to the simpler model."""
    train_df = features.filter(f"NOT {IS_HELD_OUT_SQL}")
    metrics = compare_model_errors(
        fit_bundles(train_df, MODEL_TYPES, settings=settings),
        features.filter(IS_HELD_OUT_SQL),
    )
    train_counts = (
        train_df.unpivot([], TARGETS, "target", "actual")
        .dropna()
        .groupBy("target")
        .count()
    )
    best_model_type = F.max_by("model_type", F.struct("mean_r2", simplicity())).over(
        Window.partitionBy()
    )
    return (
        metrics.join(train_counts, "target")
        .selectExpr(
            "target",
            "model_type",
            "count AS n_train",
            "n_stations AS n_test",
            "mae",
            "rmse",
            "r2",
        )
        .withColumn("mean_r2", F.avg("r2").over(Window.partitionBy("model_type")))
        .withColumn("is_winner", F.col("model_type") == best_model_type)
    )


def rank_feature_importances(
    spark: SparkSession, forest: TreeModel | BinnedModel | None
) -> DataFrame:
    """Rank all features by descending importance in a forest. The result is empty if ``forest`` is None."""
    importances = (
        dict.fromkeys(FEATURE_COLUMNS, 0.0) | forest.importances() if forest else {}
    )
    ranked = enumerate(
        sorted(importances, key=lambda name: (-importances[name], name)), start=1
    )
    records = (
        {"feature": name, "importance": importances[name], "importance_rank": rank}
        for rank, name in ranked
    )
    return create_small_dataframe(
        spark, records, "feature string, importance double, importance_rank int"
    )
