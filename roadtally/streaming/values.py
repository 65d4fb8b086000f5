"""Streams that maintain current monthly values from the feed, and the aggregates and forecasts derived from them.

Streaming state holds the latest message for each value, and each micro-batch emits the entries it updated. Upserting
those entries is idempotent, so batches can be replayed without a batch ID check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.domain import FEED_YEAR
from roadtally.feed.revisions import (
    REAL_MONTH,
    REVISION_ORDER,
    VALUE_KEY,
    current_value_sql,
    model_readings,
)
from roadtally.marts.features import MIN_KNOWN_MONTHS, with_engineered_features
from roadtally.marts.staging import get_station_adt_rows
from roadtally.ml.bundle import PREDICTION_COLUMNS, Bundle
from roadtally.operators.joins import broadcast_if_small
from roadtally.operators.latest import get_latest_rows
from roadtally.sources.incremental import rows_with_keys, upsert
from roadtally.sources.scratch import materialize
from roadtally.sources.warehouse import Warehouse
from roadtally.streaming.runner import TriggerOptions, run_stream

CURRENT_VALUES_TABLE = "live.current_values"
STATION_MONTHS_TABLE = "live.station_months"
BUCKET_MONTHS_TABLE = "live.bucket_months"
CANTON_MONTHS_TABLE = "live.canton_months"
FORECASTS_TABLE = "live.forecasts"

# The hash bucket is persisted with each row, so this must not change for an existing destination.
STATION_BUCKETS = 256


def upsert_current_values(
    feed_df: DataFrame, warehouse: Warehouse, trigger: TriggerOptions
) -> None:
    """Upsert the latest message and the distinct message count for each monthly value."""
    messages_df = feed_df.filter(REAL_MONTH).select(
        *VALUE_KEY, "reading_id", "adt_value", "issued_at"
    )
    latest_df = get_latest_rows(
        messages_df.dropDuplicates(["reading_id"]),
        VALUE_KEY,
        REVISION_ORDER,
        n_messages=F.count("*"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(warehouse, CURRENT_VALUES_TABLE, batch_df, VALUE_KEY, batch_id=batch_id)

    run_stream(warehouse, "current_values", latest_df, process_batch, trigger)


def update_canton_months(
    feed_df: DataFrame,
    annual_df: DataFrame,
    warehouse: Warehouse,
    trigger: TriggerOptions,
) -> None:
    """Maintain monthly aggregates per canton from its stations' current values.

    A revision can lower a maximum, which a running aggregate cannot retract, so station-level values are also stored
    in hash buckets. Each micro-batch re-aggregates only the affected buckets and months, then rolls the partial
    aggregates up to canton level.
    """
    latest_df = (
        feed_df.filter(
            f"metric_type = 'ADT' AND traffic_year = {FEED_YEAR} AND {REAL_MONTH}"
        )
        .groupBy("station_id", "month_num")
        .agg(F.expr(current_value_sql()).alias("adt_value"))
    )
    bucket_keys = ["bucket", "month_num"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = _join_known_stations(batch_df, annual_df, "canton")
        enriched_df = materialize(
            enriched_df.withColumn(
                "bucket", F.expr(f"pmod(hash(station_id), {STATION_BUCKETS})")
            )
        )
        upsert(
            warehouse,
            STATION_MONTHS_TABLE,
            enriched_df,
            [*bucket_keys, "station_id"],
            batch_id=batch_id,
        )
        affected_df = rows_with_keys(
            warehouse, STATION_MONTHS_TABLE, enriched_df.select(*bucket_keys).distinct()
        )
        bucket_stats_df = affected_df.groupBy(*bucket_keys, "canton").agg(
            F.expr("count(adt_value) AS n_present"),
            F.expr("count_if(adt_value IS NULL) AS n_missing"),
            F.expr("sum(adt_value) AS total"),
            F.expr("max(adt_value) AS max_adt"),
        )
        upsert(
            warehouse,
            BUCKET_MONTHS_TABLE,
            bucket_stats_df,
            [*bucket_keys, "canton"],
            batch_id=batch_id,
        )
        by_canton = warehouse.read(BUCKET_MONTHS_TABLE).groupBy("canton", "month_num")
        canton_stats_df = by_canton.agg(
            F.expr("sum(n_present) AS n_present"),
            F.expr("sum(n_missing) AS n_missing"),
            F.expr("try_divide(sum(total), sum(n_present)) AS avg_adt"),
            F.expr("max(max_adt) AS max_adt"),
        )
        warehouse.publish(CANTON_MONTHS_TABLE, canton_stats_df, batch_id=batch_id)

    run_stream(warehouse, "canton_months", latest_df, process_batch, trigger)


def maintain_forecasts(
    feed_df: DataFrame,
    annual_df: DataFrame,
    bundle: Bundle,
    warehouse: Warehouse,
    trigger: TriggerOptions,
) -> None:
    """Upsert a fourth-quarter forecast for each known station with at least ``MIN_KNOWN_MONTHS`` months of data.

    A forecast is deleted if its station falls below that minimum. State holds one entry per station with the eleven
    values the features need, so each micro-batch rescores only the updated stations without reading stored values.
    """
    has_enough_months = f"months_known >= {MIN_KNOWN_MONTHS}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = bundle.score(
            with_engineered_features(
                _join_known_stations(batch_df, annual_df, "canton", "road")
            )
        )
        forecasts_df = scored_df.select(
            "station_id", "months_known", *PREDICTION_COLUMNS.values()
        )
        upsert(
            warehouse,
            FORECASTS_TABLE,
            forecasts_df,
            ["station_id"],
            keep=has_enough_months,
            batch_id=batch_id,
        )

    run_stream(warehouse, "forecasts", model_readings(feed_df), process_batch, trigger)


def _join_known_stations(
    batch_df: DataFrame, annual_df: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join a batch to the given station columns.

    For a small batch, a broadcast semi-join filters ``annual_df`` first, so only the matching stations are shuffled.
    """
    batch_df = materialize(batch_df)
    matched_df = annual_df.join(
        broadcast_if_small(batch_df.select("station_id")), "station_id", "semi"
    )
    return (
        get_station_adt_rows(matched_df)
        .select("station_id", *columns)
        .join(batch_df, "station_id")
    )
