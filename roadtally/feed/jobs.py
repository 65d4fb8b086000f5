"""Batch jobs that read the ``monthly_feed`` table in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtally.domain import FEED_YEAR
from roadtally.feed import closing, corrections, revisions
from roadtally.marts import tables
from roadtally.settings import DEFAULTS
from roadtally.sources.tables import read_table
from roadtally.sources.warehouse import Warehouse


def merge_feed_corrections(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Merge late corrections into the fact table, building it first if missing, and retain unmatched corrections."""
    warehouse = Warehouse.open(spark, destination, data_dir)
    if not warehouse.exists(tables.MONTHLY_TABLE):
        tables.build_monthly(warehouse)
    merged_df = corrections.merge_corrections(
        warehouse, read_table(spark, data_dir, "monthly_feed")
    )
    return merged_df.select(
        *corrections.FACT_KEY,
        "adt_value",
        "previous_value",
        "reading_id",
        "months_with_data",
    )


def feed_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each monthly value with its validity interval."""
    return revisions.value_history(read_table(spark, data_dir, "monthly_feed"))


def features_as_of_cutoff(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = revisions.FORECAST_DAY
) -> DataFrame:
    """Rebuild each station's point-in-time features as of the cutoff, and count the months changed by late data."""
    return revisions.known_at_cutoff(
        read_table(spark, data_dir, "monthly_feed"), cutoff
    )


def close_feed_year(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    year: int = FEED_YEAR,
    growth_rate: float = DEFAULTS.growth_rate,
) -> DataFrame:
    """Aggregate a year of the feed into its raw table, and compare each station's actual growth with the projection."""
    feed_df = read_table(spark, data_dir, "monthly_feed")
    return closing.close_year(
        Warehouse.open(spark, destination, data_dir), feed_df, year, growth_rate
    )
