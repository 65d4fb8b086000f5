"""Human-readable reports written as sorted CSV files. Unlike other stored tables, these preserve row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.concurrency import map_concurrently
from roadtally.marts import tables
from roadtally.operators.joins import join_lookup
from roadtally.operators.reshape import union_all
from roadtally.quality import checks
from roadtally.sources.scratch import materialize
from roadtally.sources.warehouse import Warehouse


def write_lists(warehouse: Warehouse, canton: str) -> DataFrame:
    """Overwrite the tables in the ``lists`` schema and return each record's position and key as read back.

    Nulls sort last and each list's key column breaks ties. Large lists are range-partitioned into multiple files,
    whose names follow the sort order.
    """
    warehouse.require(
        tables.STATIONS_TABLE, tables.MONTHLY_TABLE, tables.REGION_SUMMARY_TABLE
    )
    stations = warehouse.read(tables.STATIONS_TABLE)
    asc = F.asc_nulls_last
    desc = F.desc_nulls_last
    list_specs: dict[str, tuple[DataFrame, list[Column], str]] = {
        "region_summary": (
            warehouse.read(tables.REGION_SUMMARY_TABLE),
            [asc("romandy_traffic_rank")],
            "canton",
        ),
        "dq_missing_by_canton": (
            checks.missing_by_canton(stations),
            [desc("pct_missing")],
            "canton",
        ),
        "dq_missing_by_month": (
            checks.missing_by_month(tables.read_stored_readings(warehouse)),
            [],
            "month_num",
        ),
        "dq_incomplete_stations": (
            checks.incomplete_stations(stations),
            [asc("months_with_data")],
            "station_id",
        ),
        "dq_flagged_stations": (
            checks.flagged_stations(stations),
            [asc("canton"), asc("station_name")],
            "station_id",
        ),
        "dq_region_inventory": (
            checks.region_inventory(stations),
            [desc("n_stations")],
            "canton",
        ),
        "dq_top_canton_stations": (
            checks.top_canton_stations(stations, canton),
            [desc("annual_adt")],
            "station_id",
        ),
        "dq_training_sufficiency": (
            checks.training_sufficiency(stations),
            [asc("pct_usable")],
            "canton",
        ),
    }

    def write_list(name: str) -> DataFrame:
        df, sort_cols, key_col = list_specs[name]
        published = warehouse.publish(
            f"lists.{name}", df.orderBy(*sort_cols, asc(key_col)), "csv"
        )
        return published.selectExpr(
            f"'{name}' AS list_name",
            "_metadata.file_name",
            f"string({key_col}) AS row_key",
        )

    return _with_record_position(
        union_all(map_concurrently(warehouse.spark, write_list, list_specs).values())
    )


def _with_record_position(df: DataFrame) -> DataFrame:
    """Add each record's list position. One task reads each multiline CSV file, so its IDs are consecutive in order."""
    df = materialize(df.withColumn("id", F.monotonically_increasing_id()))
    file_keys = ["list_name", "file_name"]
    last_position = F.sum("n_records").over(
        Window.partitionBy("list_name").orderBy("file_name")
    )
    file_stats = df.groupBy(*file_keys).agg(
        F.count("*").alias("n_records"), F.max("id").alias("last_id")
    )
    offsets = materialize(
        file_stats.select(
            *file_keys, (last_position - F.col("last_id")).alias("offset")
        )
    )
    with_offsets = join_lookup(df, offsets, file_keys, spread_by=["id"])
    return with_offsets.selectExpr(
        "list_name", "id + offset AS list_position", "row_key"
    )
