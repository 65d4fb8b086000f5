"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadtally.marts.features import feature_matrix
from roadtally.operators.limits import BROADCAST_BYTES, ROWS_PER_TASK
from roadtally.session import build_session
from roadtally.sources.schemas import INPUT_TABLES
from roadtally.sources.scratch import materialize
from roadtally.sources.tables import read_table
from roadtally.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone far from UTC so that jobs that depend on the session time zone fail.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-data plans on small tables by disabling size-based broadcasts and splitting hot keys."""
    configure(BROADCAST_BYTES.key, -1)
    configure(ROWS_PER_TASK.key, 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("roadtally.ingest.parsing.LINES_PER_SEGMENT", 4)


@pytest.fixture(params=["simple plan", "plan for large data"])
def either_plan(request):
    """Run a test once with the default settings and once with :func:`as_if_large`."""
    if request.param != "simple plan":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the generated dataset with about 200 stations."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of the generated dataset with about 2,000 stations."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory with the small dataset plus the handwritten edge cases from :mod:`tests.awkward`."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name in INPUT_TABLES:
        generated = pq.read_table(f"{small_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(awkward.TABLES[name], generated.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, generated]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory with an empty copy of every input table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def features(spark, small_dir):
    """Return the materialized feature matrix for the small dataset."""
    return materialize(feature_matrix(read_table(spark, small_dir, "annual_results")))
