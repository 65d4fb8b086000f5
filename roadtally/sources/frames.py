"""Create DataFrames from small collections of Python records, such as the metrics of a training session."""

from collections.abc import Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, records: Iterable[dict[str, Any]], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame in record order. Extra keys are ignored and missing keys become null."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    ).coalesce(1)
