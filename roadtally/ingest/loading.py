"""Write the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.concurrency import run_concurrently, map_concurrently
from roadtally.domain import MONTH_COLUMNS
from roadtally.functions.numbers import count_non_null
from roadtally.functions.stations import in_region
from roadtally.ingest import editions, parsing
from roadtally.sources.deliveries import Deliveries
from roadtally.sources.warehouse import Warehouse

ANNUAL_TABLE = "raw.annual_results"
CLASSES_TABLE = "raw.adtwithclasses"
NOTES_TABLE = "raw.station_notes"
BULLETIN_TABLES = {"annual": ANNUAL_TABLE, "classes": CLASSES_TABLE}


def load_bulletins(
    deliveries: Deliveries, warehouse: Warehouse, *, newest_only: bool = False
) -> DataFrame:
    """Overwrite both bulletin tables with all editions, or only the latest rows, and return their union."""

    def load_table(kind: str) -> DataFrame:
        df = parsing.parse_bulletin_rows(deliveries.lines(deliveries.of_kind(kind)))
        df = editions.to_raw_schema(
            editions.get_latest_records(df) if newest_only else df, "kept"
        )
        published = warehouse.publish(
            BULLETIN_TABLES[kind], df, all_editions=not newest_only
        )
        return published.withColumn("kind", F.lit(kind))

    annual, classes = map_concurrently(
        warehouse.spark, load_table, BULLETIN_TABLES
    ).values()
    return annual.unionByName(classes)


def load_notes(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Overwrite the notes table and return it."""
    return warehouse.publish(
        NOTES_TABLE, parsing.note_rows(deliveries.lines(deliveries.of_kind("notes")))
    )


def load_all(
    deliveries: Deliveries, warehouse: Warehouse, *, newest_only: bool = False
) -> None:
    """Overwrite the three raw tables. Nothing is written unless every file kind was delivered."""
    deliveries.require([*BULLETIN_TABLES, "notes"])
    run_concurrently(
        warehouse.spark,
        lambda: load_bulletins(deliveries, warehouse, newest_only=newest_only),
        lambda: load_notes(deliveries, warehouse),
    )


def current_bulletin(warehouse: Warehouse, kind: str = "annual") -> DataFrame:
    """Read a bulletin table for downstream stages, dropping superseded rows if it was loaded with all editions."""
    table = BULLETIN_TABLES[kind]
    df = warehouse.read(table)
    has_all_editions = not warehouse.reads_in_place(table) and warehouse.current(
        table
    ).details.get("all_editions")
    return editions.get_latest_records(df) if has_all_editions else df


def summarize_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row with raw table row counts and station counts: total, in region, gap-free and with notes."""
    is_gap_free = (F.col("metric_type") == "ADT") & (
        count_non_null(MONTH_COLUMNS) == len(MONTH_COLUMNS)
    )
    annual_flags = warehouse.read(ANNUAL_TABLE).select(
        "station_id",
        F.lit(True).alias("total"),
        in_region().alias("romandy"),
        is_gap_free.alias("gap_free"),
    )
    note_flags = (
        warehouse.read(NOTES_TABLE)
        .filter("station_id IS NOT NULL")
        .selectExpr("station_id", "true AS noted")
    )
    flag_cols = ["total", "romandy", "gap_free", "noted"]
    tables = {
        "annual_rows": ANNUAL_TABLE,
        "class_rows": CLASSES_TABLE,
        "note_rows": NOTES_TABLE,
    }
    return (
        annual_flags.unionByName(note_flags, allowMissingColumns=True)
        .groupBy("station_id")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flag_cols))
        .agg(*(F.count_if(flag).alias(f"{flag}_stations") for flag in flag_cols))
        .selectExpr(
            *(
                f"{warehouse.row_count(table)}L AS {name}"
                for name, table in tables.items()
            ),
            "*",
        )
    )
