"""Test helpers for comparing results with each other and with DuckDB."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from roadtally.sources.schemas import INPUT_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        assert left.type == right.type, f"{name} is {left.type} instead of {right.type}"
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=tolerance, atol=tolerance
            )
        else:
            is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        if len(mismatches):
            index = int(mismatches[0])
            detail = f"{left[index].as_py()!r} instead of {right[index].as_py()!r} in {actual.slice(index, 1).to_pylist()}"
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, first {detail}"
            )


def _normalize_and_sort(data: DataFrame | pa.Table) -> pa.Table:
    """Cast lists to strings and timestamps to UTC, then sort by the non-float columns followed by the floats."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            column = pa.array(map(str, column.to_pylist()), pa.string())
        elif pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect a small DataFrame into a dict of rows indexed by ``keys``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's input (``read``) and shuffle write (``shuffled``) records, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
