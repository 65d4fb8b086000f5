"""Ingest bulletin files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.concurrency import run_concurrently
from roadtally.ingest.editions import (
    MERGE_ACTION_SQL,
    ROW_KEY,
    to_raw_schema,
    get_latest_records,
)
from roadtally.ingest.loading import BULLETIN_TABLES, current_bulletin
from roadtally.ingest.parsing import PROVENANCE_COLUMNS, parse_bulletin_rows
from roadtally.operators.reshape import union_all
from roadtally.sources.deliveries import Deliveries
from roadtally.sources.incremental import upsert
from roadtally.sources.scratch import materialize
from roadtally.sources.warehouse import Warehouse
from roadtally.streaming.runner import TriggerOptions, is_batch_committed, run_stream

UPSERT_KEY = ("kind", *ROW_KEY)
LISTINGS_TABLE = "live.bulletin_listings"


def upsert_raw_tables(
    deliveries: Deliveries, warehouse: Warehouse, trigger: TriggerOptions
) -> None:
    """Upsert rows from newly delivered files into both raw tables, and count the source files per key.

    The stream carries file metadata rather than lines, so each file is always parsed in full. Rows with the same key
    are ordered by the provenance columns, so a late-arriving older edition never overwrites a newer one and a
    micro-batch does not need to read the target tables.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        files_df = materialize(files_df)
        # New files have new IDs, so filtering on their range lets the scan skip most of the archived lines.
        id_range = files_df.agg(F.min("file_id"), F.max("file_id")).first()
        parsed_df = materialize(
            parse_bulletin_rows(
                deliveries.lines(files_df).filter(F.col("file_id").between(*id_range))
            )
        )

        def upsert_raw_table(kind: str) -> None:
            updates_df = to_raw_schema(
                get_latest_records(parsed_df.filter(F.col("kind") == kind)), "inserted"
            )
            merge_exprs = {"merge_action": MERGE_ACTION_SQL}
            upsert(
                warehouse,
                BULLETIN_TABLES[kind],
                updates_df,
                ROW_KEY,
                order=PROVENANCE_COLUMNS,
                folds=merge_exprs,
            )

        def update_file_counts() -> None:
            if not is_batch_committed(warehouse, LISTINGS_TABLE, batch_id):
                counts_df = parsed_df.groupBy(*UPSERT_KEY).agg(
                    F.countDistinct("file_id").alias("n_files")
                )
                upsert(
                    warehouse,
                    LISTINGS_TABLE,
                    counts_df,
                    UPSERT_KEY,
                    folds={"n_files": "sum(n_files)"},
                    batch_id=batch_id,
                )

        run_concurrently(
            warehouse.spark,
            update_file_counts,
            *(partial(upsert_raw_table, kind) for kind in BULLETIN_TABLES)
        )

    file_stream_df = deliveries.files(trigger.reader(warehouse.spark)).filter(
        F.col("kind").isin(*BULLETIN_TABLES)
    )
    run_stream(warehouse, "bulletins", file_stream_df, process_batch, trigger)


def read_current_rows(warehouse: Warehouse) -> DataFrame:
    """Return the union of both raw tables with ``kind`` and ``n_files``, the number of streamed files containing the key."""
    raw_df = union_all(
        current_bulletin(warehouse, kind).withColumn("kind", F.lit(kind))
        for kind in BULLETIN_TABLES
    )
    return raw_df.join(warehouse.read(LISTINGS_TABLE), list(UPSERT_KEY), "left").fillna(
        {"n_files": 0}
    )
