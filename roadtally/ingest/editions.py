"""Deduplicate, upsert and diff the successive editions of a bulletin that each office delivers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.literals import sql_literal
from roadtally.functions.months import month_values
from roadtally.ingest.parsing import PROVENANCE_COLUMNS
from roadtally.operators.joins import join_lookup
from roadtally.operators.latest import get_latest_rows
from roadtally.operators.reshape import explode_months
from roadtally.operators.running import OrderedGroups, RunningAggregate
from roadtally.sources.schemas import BULLETIN_SCHEMA
from roadtally.sources.scratch import materialize

ROW_KEY = ("station_id", "metric_type")

# Aggregates a key's rows into its merge action relative to the table as it was last loaded.
MERGE_ACTION_SQL = """CASE
    WHEN bool_and(merge_action = 'kept') THEN 'kept'
    WHEN bool_and(merge_action = 'inserted') THEN 'inserted'
    ELSE 'updated'
END"""


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest row per station and metric, ordered by delivery time, then file id, then line number."""
    return get_latest_rows(df, ROW_KEY, PROVENANCE_COLUMNS)


def to_raw_schema(df: DataFrame, merge_action: str) -> DataFrame:
    """Conform bulletin rows to the raw table schema shared by loading, merging and streaming.

    Provenance is preserved. Rows that predate all deliveries have null provenance, so any delivery supersedes them.
    """
    defaults = {
        "delivered_at": "timestamp(NULL)",
        "file_id": "bigint(NULL)",
        "line_no": "bigint(NULL)",
    }
    defaults["merge_action"] = sql_literal(merge_action)
    metadata_exprs = (
        name if name in df.columns else f"{default} AS {name}"
        for name, default in defaults.items()
    )
    return df.selectExpr(*BULLETIN_SCHEMA, *metadata_exprs)


def upsert_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert parsed rows into a raw table. File order and duplicate files do not affect the result."""
    candidates = to_raw_schema(existing, "kept").union(
        to_raw_schema(incoming, "inserted")
    )
    return get_latest_rows(
        candidates, ROW_KEY, PROVENANCE_COLUMNS, merge_action=F.expr(MERGE_ACTION_SQL)
    ).select(candidates.columns)


def diff_editions(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the monthly values that differ between each edition and the same office's previous edition.

    An edition is a file with at least one row. A station or metric missing from a file is treated as twelve nulls.
    """
    series = rows.select("file_id", *ROW_KEY, "line_no", month_values().alias("months"))
    series = materialize(get_latest_rows(series, ["file_id", *ROW_KEY], ["line_no"]))
    editions = files.select("file_id", "office", "delivered_at").join(
        series.select("file_id").distinct(), "file_id"
    )
    office_groups = OrderedGroups.measure(
        files, ["office"], ["delivered_at", "file_id"]
    )
    editions = office_groups.with_running(
        editions,
        before=RunningAggregate("nearest", F.col("file_id")),
        after=RunningAggregate("nearest", F.col("file_id"), ahead=True),
    )

    # Each row is compared twice: as the new value for its own edition and as the old value for the next.
    diff_keys = ["edition", "previous_file_id", "office", *ROW_KEY]
    stacked = join_lookup(
        series, materialize(editions), ["file_id"], spread_by=ROW_KEY
    ).selectExpr(
        "office",
        *ROW_KEY,
        """stack(2, file_id, before, NULL, months, after, file_id, months, NULL)
           AS (edition, previous_file_id, old_value, new_value)""",
    )
    paired = (
        stacked.filter("edition IS NOT NULL AND previous_file_id IS NOT NULL")
        .groupBy(*diff_keys)
        .agg(
            *(
                F.first(column, ignorenulls=True).alias(column)
                for column in ("old_value", "new_value")
            )
        )
    )
    return (
        explode_months(paired, diff_keys, ["old_value", "new_value"])
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "edition AS file_id",
            *ROW_KEY,
            "month_num",
            "office",
            "previous_file_id",
            "old_value",
            "new_value",
            "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'revised' END"
            " AS change_type",
        )
    )
