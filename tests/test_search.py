"""Test the hyperparameter search and the trees it trains in shared passes over the data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally.domain import BOOSTING, FOREST
from roadtally.marts.features import FEATURE_COLUMNS
from roadtally.ml import jobs
from roadtally.ml.bundle import Bundle
from roadtally.ml.preparation import build_target_samples
from roadtally.ml.trees import TreeSettings
from roadtally.sources.scratch import materialize
from tests.brute_force import scores

SEED = 42
SMALL_FOREST = TreeSettings(
    n_estimators=20, max_depth=5, min_samples_leaf=2, max_features="0.5"
)
SMALL_BOOSTING = TreeSettings(
    n_estimators=15, max_depth=3, min_samples_leaf=12, learning_rate=0.3, subsample=0.8
)


@pytest.fixture(scope="module")
def coarse(spark):
    """Return synthetic stations with one bin per feature value; of three populated features, one contains nulls."""
    feature_exprs = dict.fromkeys(FEATURE_COLUMNS, F.lit(None).cast("double"))
    feature_exprs |= {
        name: F.expr(f"double(pmod(hash(id, {n}), 7))")
        for n, name in enumerate(FEATURE_COLUMNS[:3])
    }
    target = F.expr("adt_jan * adt_feb + adt_mar + pmod(hash(id), 100000) / 20000D")
    df = (
        spark.range(400)
        .withColumns(feature_exprs)
        .withColumn("adt_oct", target)
        .withColumnRenamed("id", "station_id")
    )
    return materialize(
        df.withColumn("adt_mar", F.expr("if(station_id % 9 = 0, NULL, adt_mar)"))
    )


def find_best_split(
    feature_matrix, labels, weights, node_mask: np.ndarray, min_leaf: int
) -> list[np.ndarray]:
    """Find a node's best split over all features and thresholds, or return the node itself if no split is valid."""

    def squared_error(mask: np.ndarray) -> float:
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    left_masks = (
        column <= threshold
        for column in feature_matrix.T
        for threshold in np.unique(column[node_mask & (weights > 0)])
    )
    valid_splits = [
        split
        for split in ([node_mask & left, node_mask & ~left] for left in left_masks)
        if min(split @ weights) >= min_leaf
    ]
    return min(
        valid_splits,
        key=lambda split: round(sum(map(squared_error, split)), 6),
        default=[node_mask],
    )


def leaf_means(leaves: list[np.ndarray], labels, weights) -> np.ndarray:
    return sum(
        leaf * np.average(labels[leaf], weights=weights[leaf]) for leaf in leaves
    )


def test_search_job_flags_and_saves_best_model_per_model_type(
    spark, small_dir, features, warehouse
):
    trials = jobs.random_search_cv(
        spark, small_dir, warehouse.root, target="adt_dec", draws=3
    ).toPandas()
    actual = features.toPandas().adt_dec.dropna()
    assert trials.cv_mae.max() < (actual - actual.mean()).abs().mean() / 2
    for model_type, unused_params in {
        FOREST: ["learning_rate", "subsample"],
        BOOSTING: ["max_features"],
    }.items():
        model_trials = trials[trials.model_type == model_type]
        assert model_trials.draw.tolist() == [1, 2, 3] and model_trials[
            unused_params
        ].isna().all(axis=None)
        assert model_trials.cv_mae[model_trials.is_best].tolist() == [
            model_trials.cv_mae.min()
        ]
        forecasts = (
            Bundle.load(warehouse, jobs.TUNED_MODEL_TABLES[model_type])
            .forecasts(features)
            .toPandas()
            .dropna()
        )
        assert set(forecasts.target) == {"adt_dec"}
        assert (
            scores(forecasts.actual, forecasts.predicted)[0] < model_trials.cv_mae.min()
        )
