"""Streams that monitor the feed for invalid messages, drift from the projection and reporting gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.concurrency import run_concurrently
from roadtally.domain import FEED_YEAR, METRICS
from roadtally.feed.revisions import REAL_MONTH
from roadtally.functions.literals import sql_list
from roadtally.functions.months import month_values
from roadtally.functions.times import (
    elapsed_microseconds,
    to_microseconds,
    time_bucket,
    utc_date,
)
from roadtally.marts.staging import get_station_adt_rows
from roadtally.operators.joins import fits_broadcast, join_lookup, join_sparse
from roadtally.settings import DEFAULTS
from roadtally.sources.incremental import rows_with_keys, upsert
from roadtally.sources.scratch import materialize
from roadtally.sources.warehouse import Warehouse
from roadtally.streaming.runner import (
    TriggerOptions,
    merge_aggregates_idempotent,
    append_idempotent,
    run_stream,
)

ACCEPTED_TABLE = "live.accepted_messages"
QUARANTINE_TABLE = "live.quarantined_messages"
DAILY_COUNTS_TABLE = "live.daily_message_counts"
DRIFT_WINDOWS_TABLE = "live.drift_windows"
HEARTBEATS_TABLE = "live.signs_of_life"
STATION_SILENCES_TABLE = "live.station_silences"
SILENCES_TABLE = "live.silences"

LATE_AFTER = timedelta(hours=24)
SILENT_AFTER = timedelta(days=45)
# Spark aligns windows to the Unix epoch, so with a weekly slide they start on Thursdays at 00:00 UTC.
DRIFT_WINDOW, DRIFT_STEP = "28 days", "7 days"

_VERDICT_SQL = f"""CASE
    WHEN NOT {REAL_MONTH} THEN 'bad_month'
    WHEN metric_type NOT IN ({sql_list(METRICS)}) THEN 'unknown_metric'
    WHEN is_known IS NULL THEN 'unknown_station'
    ELSE 'accepted'
END"""

# An ongoing gap grows whenever any station advances the feed's latest event time, so its duration is computed on read.
_SILENCES_VIEW_SQL = f"""
WITH spans AS (
    SELECT station_id, (SELECT max(last_seen) FROM {{stations}}) AS feed_end,
           inline(array_append(closed, struct(last_seen AS silent_from, timestamp(NULL) AS silent_until)))
    FROM {{stations}}
), measured AS (
    SELECT *, unix_micros(coalesce(silent_until, feed_end)) - unix_micros(silent_from) AS length FROM spans
)
SELECT station_id, silent_from, silent_until, int(length DIV {to_microseconds(timedelta(days=1))}) AS silent_days
FROM measured
WHERE length > {to_microseconds(SILENT_AFTER)}
"""


def validate_messages(
    feed_df: DataFrame,
    annual_df: DataFrame,
    warehouse: Warehouse,
    trigger: TriggerOptions,
) -> None:
    """Deduplicate messages, append each to the accepted table or quarantine it with a reason, and update daily counts."""
    stations_df = materialize(
        get_station_adt_rows(annual_df).selectExpr("station_id", "true AS is_known")
    )
    key_columns = ["received_date", "verdict"]
    count_columns = ["n_messages", "n_null_values", "n_late"]

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = _flag_known_stations(materialize(batch_df), stations_df)
        checked_df = flagged_df.selectExpr(
            *batch_df.columns, f"{_VERDICT_SQL} AS verdict"
        )
        counts_df = checked_df.groupBy(
            utc_date("received_at").alias("received_date"), "verdict"
        ).agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.isnull("adt_value")).alias("n_null_values"),
            F.count_if(
                elapsed_microseconds("issued_at", "received_at")
                > to_microseconds(LATE_AFTER)
            ).alias("n_late"),
        )
        run_concurrently(
            warehouse.spark,
            lambda: append_idempotent(
                warehouse,
                ACCEPTED_TABLE,
                checked_df.filter("verdict = 'accepted'").drop("verdict"),
                batch_id,
            ),
            lambda: append_idempotent(
                warehouse,
                QUARANTINE_TABLE,
                checked_df.filter("verdict != 'accepted'"),
                batch_id,
            ),
            lambda: merge_aggregates_idempotent(
                warehouse,
                DAILY_COUNTS_TABLE,
                counts_df,
                key_columns,
                sum_counts,
                batch_id,
            ),
        )

    run_stream(
        warehouse,
        "validation",
        feed_df.dropDuplicates(["reading_id"]),
        process_batch,
        trigger,
    )


def _flag_known_stations(messages_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add ``is_known`` to a materialized batch: true if the message's station is in ``stations_df``, otherwise null.

    If ``stations_df`` is too large to broadcast, only the batch's distinct station IDs are shuffled to anti-join it.
    The messages are then joined to the unmatched IDs, which shuffles at most the messages that may match them.
    """
    if fits_broadcast(stations_df):
        return join_lookup(
            messages_df,
            stations_df,
            ["station_id"],
            spread_by=["reading_id"],
            how="left",
        )
    station_ids_df = messages_df.select("station_id").distinct()
    unmatched_df = materialize(
        station_ids_df.join(stations_df, "station_id", "anti").withColumn(
            "is_unknown", F.lit(True)
        )
    )
    flagged_df = join_sparse(
        messages_df, unmatched_df, ["station_id"], spread_by=["reading_id"], how="left"
    )
    return flagged_df.withColumn(
        "is_known",
        F.expr("if(station_id IS NOT NULL AND is_unknown IS NULL, true, NULL)"),
    )


def monitor_drift(
    feed_df: DataFrame,
    annual_df: DataFrame,
    warehouse: Warehouse,
    trigger: TriggerOptions,
    growth_rate: float = DEFAULTS.growth_rate,
    max_mape: float = DEFAULTS.thresholds.max_canton_mape,
) -> None:
    """Track the MAPE per sliding window and canton against last year's monthly values grown by ``growth_rate``."""
    last_year_df = materialize(
        get_station_adt_rows(annual_df).select(
            "station_id", "canton", month_values().alias("months")
        )
    )
    key_columns = ["window_start", "canton"]
    projection = F.expr("element_at(months, month_num)") * (1 + growth_rate)
    abs_pct_error = 100 * F.abs((F.col("adt_value") - projection) / F.col("adt_value"))

    def merge_window_metrics(windows_df: DataFrame) -> DataFrame:
        mape = F.expr("sum(error_sum) / sum(n_messages)")
        return windows_df.groupBy(*key_columns).agg(
            F.sum("n_messages").alias("n_messages"),
            mape.alias("mape"),
            F.max("max_error").alias("max_error"),
            (mape > max_mape).alias("alert"),
            F.sum("error_sum").alias("error_sum"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_df = (
            join_lookup(
                materialize(batch_df),
                last_year_df,
                ["station_id"],
                spread_by=["reading_id"],
            )
            .withColumn("error", abs_pct_error)
            .filter("error IS NOT NULL")
            .groupBy(
                F.window("issued_at", DRIFT_WINDOW, DRIFT_STEP).start.alias(
                    "window_start"
                ),
                "canton",
            )
            .agg(
                F.count("*").alias("n_messages"),
                F.sum("error").alias("error_sum"),
                F.max("error").alias("max_error"),
            )
        )
        merge_aggregates_idempotent(
            warehouse,
            DRIFT_WINDOWS_TABLE,
            windows_df,
            key_columns,
            merge_window_metrics,
            batch_id,
        )

    messages_df = feed_df.filter(
        f"metric_type = 'ADT' AND traffic_year = {FEED_YEAR} AND {REAL_MONTH} AND adt_value != 0"
    )
    run_stream(
        warehouse,
        "drift",
        messages_df.dropDuplicates(["reading_id"]),
        process_batch,
        trigger,
    )


def monitor_silences(
    feed_df: DataFrame, warehouse: Warehouse, trigger: TriggerOptions
) -> None:
    """Track reporting gaps: periods of more than 45 days in which a station issued no messages.

    Such a gap cannot fit inside a 45-day time bucket, so state only needs each station's first and last timestamp per
    bucket, regardless of message volume or lateness. Each micro-batch recomputes only the stations it contains.
    """
    key_columns = ["station_id", "slot"]
    heartbeats_df = feed_df.groupBy(
        "station_id", time_bucket("issued_at", SILENT_AFTER).alias("slot")
    ).agg(F.min("issued_at").alias("first_seen"), F.max("issued_at").alias("last_seen"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        upsert(warehouse, HEARTBEATS_TABLE, batch_df, key_columns, batch_id=batch_id)
        affected_df = rows_with_keys(
            warehouse, HEARTBEATS_TABLE, batch_df.select("station_id")
        )
        upsert(
            warehouse,
            STATION_SILENCES_TABLE,
            find_closed_silences(affected_df),
            ["station_id"],
            batch_id=batch_id,
        )
        if not warehouse.exists(SILENCES_TABLE):
            warehouse.publish_view(
                SILENCES_TABLE, _SILENCES_VIEW_SQL, {"stations": STATION_SILENCES_TABLE}
            )

    run_stream(warehouse, "silence", heartbeats_df, process_batch, trigger)


def find_closed_silences(heartbeats_df: DataFrame) -> DataFrame:
    """Return each station's ``last_seen`` time and its closed gaps longer than ``SILENT_AFTER``.

    A year has only about eight time buckets, so the window partitions and collected arrays stay small.
    """
    next_seen = F.lead("first_seen").over(
        Window.partitionBy("station_id").orderBy("slot")
    )
    exceeds_threshold = elapsed_microseconds(
        "last_seen", "silent_until"
    ) > to_microseconds(SILENT_AFTER)
    gap = F.when(
        exceeds_threshold,
        F.struct(F.col("last_seen").alias("silent_from"), "silent_until"),
    )
    by_station = heartbeats_df.withColumn("silent_until", next_seen).groupBy(
        "station_id"
    )
    return by_station.agg(
        F.max("last_seen").alias("last_seen"), F.collect_list(gap).alias("closed")
    )
