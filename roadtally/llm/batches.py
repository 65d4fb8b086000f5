"""Helpers for applying Python functions to DataFrames in size-bounded Arrow batches of text."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.llm.arrays import slice_by_capacity

BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def repartition_for_compute(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by key with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from arrays or lists keyed by column name."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks with at most ``max_bytes`` of ``text``. An oversized row gets its own chunk."""
    sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
    return (batch[row_slice] for row_slice in slice_by_capacity(sizes, max_bytes))


@contextmanager
def bounded_transfers(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to about :data:`BATCH_BYTES` for jobs run in this context.

    Several copies of each batch are held off-heap, and by default a batch can be an entire partition.
    """
    previous_limit = spark.conf.get(_ARROW_MAX_BYTES_CONF)
    spark.conf.set(_ARROW_MAX_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, previous_limit)


def release_freed_memory() -> None:
    """Return freed Arrow and numpy memory to the OS. Their allocators retain it, and Python workers are reused."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to size-bounded batches with a binary ``text`` column. It may return any number of rows."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            record_batch(batch_fn(chunk), schema)
            for batch in batches
            for chunk in split_batch(batch, max_bytes)
        )

    return df.mapInArrow(process_batches, ddl)


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    **inputs: Column,
) -> DataFrame:
    """Add or replace the columns declared in ``ddl`` without a shuffle.

    ``batch_fn`` receives size-bounded batches of ``inputs``, which must include a binary ``text`` column, and returns
    one value per row. All other columns stay in the JVM.
    """
    schema = arrow_schema(ddl)
    input_names = list(inputs)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def batch_udf(*columns: pa.Array) -> pa.Array:
        results = [
            record_batch(batch_fn(chunk), schema)
            for chunk in split_batch(pa.record_batch(list(columns), names=input_names))
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF as non-deterministic so that a filter on its result does not evaluate it a second time.
    result_col = temp_column_name()
    annotated = df.withColumn(
        result_col, batch_udf.asNondeterministic()(*inputs.values())
    )
    return annotated.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)
