"""Tests for scratch storage usage during model fitting and scoring. All station data is synthetic."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from roadtally.domain import BOOSTING, FOREST, MONTH_COLUMNS
from roadtally.marts.features import FEATURE_COLUMNS
from roadtally.ml import baselines, binned, jobs
from roadtally.ml.preparation import TrainingSample
from roadtally.ml.splitting import make_leaf_nodes
from roadtally.operators.limits import BROADCAST_BYTES
from roadtally.sources import scratch
from roadtally.sources.frames import create_small_dataframe

SAMPLE = TrainingSample("adt_oct", "true", 40, {"adt_jan": 19.5}, 19.5)
CODING = binned.BinEncoding(SAMPLE.medians, {"adt_jan": [9.0, 19.0, 29.0]}, 0.0, 1.0)


@pytest.fixture
def stations(spark):
    return spark.range(40, numPartitions=2).selectExpr(
        "id AS station_id", "1D * id AS adt_jan", "1D * id AS adt_oct"
    )


@pytest.fixture
def new_folders(spark):
    """Return a function that lists the scratch directories created since the test started."""
    shared_dir = Path(urlparse(scratch.get_shared_dir(spark)).path)
    existing_dirs = set(shared_dir.iterdir())
    return lambda: set(shared_dir.iterdir()) - existing_dirs


def test_scoring_keeps_one_copy_of_rows_regardless_of_model_size(
    spark, stations, new_folders, configure
):
    leaf = make_leaf_nodes(1)
    leaf["value"] = 7
    parts = (
        {"part": part, "roots": [0], "nodes": leaf.tobytes(), "gains": [0.0]}
        for part in range(4)
    )
    configure(BROADCAST_BYTES.key, leaf.nbytes)
    scored_df = binned.BinnedModel(
        FOREST,
        CODING,
        2,
        create_small_dataframe(spark, parts, binned.MODEL_PARTS_SCHEMA),
    ).score(stations, "predicted")
    assert sorted(scored_df.select("station_id", "predicted").collect()) == [
        (station_id, 14.0) for station_id in range(40)
    ]
    assert len(new_folders()) == 1


def test_rolling_checkpoint_rejects_already_checkpointed_rdd(spark, new_folders):
    checkpointed_rdd = scratch.kept(spark.sparkContext.range(3, numSlices=1))
    rolling_checkpoint = scratch.RollingCheckpoint(spark.sparkContext)
    with pytest.raises(ValueError, match="checkpoint already"):
        rolling_checkpoint.keep(checkpointed_rdd)
    rolling_checkpoint.close()
    assert len(new_folders()) == 1 and checkpointed_rdd.count() == 3


def test_model_families_share_materialized_training_data_per_target(
    stations, new_folders, monkeypatch
):
    for estimator in (RandomForestRegressor, GBTRegressor):
        monkeypatch.setattr(estimator, "fit", lambda self, df: df)
    bundles = baselines.fit_bundles_from_samples(
        stations, [FOREST, BOOSTING], {"adt_oct": SAMPLE}
    )
    assert [
        bundle.models["adt_oct"].ensemble.count() for bundle in bundles.values()
    ] == [40, 40]
    assert len(new_folders()) == 1


def test_forests_are_fitted_sequentially_when_they_saturate_cores(
    stations, monkeypatch
):
    events = []

    def fake_fit(self, df):
        events.append("begun")
        time.sleep(0.5)
        events.append("done")

    monkeypatch.setattr(RandomForestRegressor, "fit", fake_fit)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    baselines.fit_bundles_from_samples(
        stations, [FOREST], dict.fromkeys(["first", "second", "third"], SAMPLE)
    )
    assert events == ["begun", "done"] * 3


def test_holdout_comparison_stores_features_compressed(
    spark, new_folders, monkeypatch, tmp_path
):
    metadata_exprs = [
        "id AS station_id",
        "'Made up' AS station_name",
        "'VD' AS canton",
        "'A 1' AS road",
        "'ADT' AS metric_type",
    ]
    month_exprs = (
        f"double(1 + pmod(hash(id, '{name}'), 50000)) AS {name}"
        for name in MONTH_COLUMNS
    )
    spark.range(5_000).selectExpr(*metadata_exprs, *month_exprs).write.parquet(
        str(tmp_path / "annual_results.parquet")
    )
    monkeypatch.setattr(
        baselines, "holdout_comparison", lambda features_df: features_df
    )
    features_df = jobs.holdout_model_comparison(spark, str(tmp_path))
    stored_bytes = sum(
        file.stat().st_size for folder in new_folders() for file in folder.iterdir()
    )
    assert (
        features_df.count() == 5_000 and stored_bytes < 5_000 * len(FEATURE_COLUMNS) * 8
    )
