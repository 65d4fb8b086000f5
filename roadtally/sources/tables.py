"""Read input tables stored as ``<name>.parquet`` in a data directory, each a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from roadtally.sources import files
from roadtally.sources.schemas import INPUT_TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists in the data directory."""
    return files.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(reader: DataStreamReader, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream. The source rejects single-file paths, so braces make the path a glob."""
    return reader.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, f"{{{name}}}")
    )
