"""Backfill the point-in-time station state for each past delivery date.

Daily snapshots would repeat every station for every day. Instead, each version of a station is stored once with its
validity range (SCD Type 2), and the quality metrics are aggregated per range before the ranges are exploded into days.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.domain import VALUE_COLUMNS
from roadtally.functions.numbers import percent, safe_divide
from roadtally.functions.stations import traffic_rank_key
from roadtally.functions.times import utc_date
from roadtally.ingest.parsing import PROVENANCE_COLUMNS, parse_bulletin_rows
from roadtally.marts.staging import with_classification
from roadtally.operators.latest import get_latest_rows
from roadtally.operators.reshape import union_all
from roadtally.quality.checks import IS_TRAINABLE_SQL
from roadtally.sources.deliveries import Deliveries
from roadtally.sources.scratch import materialize
from roadtally.sources.warehouse import Warehouse

STATION_HISTORY_TABLE = "staging.station_history"
DAILY_VERDICTS_TABLE = "quality.daily_verdicts"


def backfill(
    deliveries: Deliveries,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    canton: str,
) -> DataFrame:
    """Overwrite the station history and daily verdicts for an inclusive date range, and return those verdicts."""
    if start_date > end_date:
        raise ValueError(
            f"the first run date, {start_date}, is after the last, {end_date}"
        )
    files = deliveries.of_kind("annual").withColumn(
        "run_date", utc_date("delivered_at")
    )
    files = files.filter(F.col("run_date") <= _date_literal(end_date))
    versions = build_station_versions(parse_bulletin_rows(deliveries.lines(files)))
    in_range = F.col("run_date").between(
        _date_literal(start_date), _date_literal(end_date)
    )

    history_parts = [_clip_validity_ranges(versions, start_date, end_date)]
    if warehouse.exists(STATION_HISTORY_TABLE):
        existing_history = warehouse.read(STATION_HISTORY_TABLE)
        history_parts += (
            [
                _clip_validity_ranges(
                    existing_history, date.min, start_date - timedelta(1)
                )
            ]
            if start_date > date.min
            else []
        )
        history_parts += (
            [_clip_validity_ranges(existing_history, end_date + timedelta(1), date.max)]
            if end_date < date.max
            else []
        )
    backfilled_versions = _clip_validity_ranges(
        warehouse.publish(STATION_HISTORY_TABLE, union_all(history_parts)),
        start_date,
        end_date,
    )

    run_dates = materialize(
        files.filter(in_range).groupBy("run_date").agg(F.count("*").alias("n_files"))
    )
    verdicts = daily_verdicts(backfilled_versions, run_dates, canton)
    if warehouse.exists(DAILY_VERDICTS_TABLE):
        verdicts = verdicts.union(
            warehouse.read(DAILY_VERDICTS_TABLE).filter(~in_range)
        )
    return warehouse.publish(DAILY_VERDICTS_TABLE, verdicts).filter(in_range)


def read_state_as_of(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return the station rows as of the end of a backfilled date."""
    return warehouse.read(STATION_HISTORY_TABLE).filter(
        _date_literal(run_date).between(F.col("valid_from"), F.col("valid_to"))
    )


def build_station_versions(bulletin_rows: DataFrame) -> DataFrame:
    """Return the latest ``ADT`` row per station and delivery date, with its validity range and ``change`` type, if any.

    Rows are deduplicated first, so a window partition holds one row per day however often a station is listed.
    """
    adt_rows = (
        bulletin_rows.filter("metric_type = 'ADT'")
        .withColumn("valid_from", utc_date("delivered_at"))
        .drop("kind")
    )
    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    current_values = F.struct("station_name", "canton", "road", *VALUE_COLUMNS)
    previous_values = F.lag(current_values).over(station_window)
    return get_latest_rows(
        adt_rows, ["station_id", "valid_from"], PROVENANCE_COLUMNS
    ).withColumns(
        {
            "valid_to": F.coalesce(
                F.date_sub(F.lead("valid_from").over(station_window), 1),
                _date_literal(date.max),
            ),
            "change": F.when(previous_values.isNull(), "added").when(
                previous_values != current_values, "revised"
            ),
        }
    )


def daily_verdicts(versions: DataFrame, run_dates: DataFrame, canton: str) -> DataFrame:
    """Return the counts of added and revised stations and the quality verdict as of each run date."""
    is_new_version = utc_date("delivered_at") == F.col("valid_from")
    count_exprs = {
        "total_stations": "count(*)",
        "romandy_stations": "count_if(is_romandy)",
        "stations_complete_data": "count_if(months_with_data = 12)",
        "stations_ml_usable": f"count_if({IS_TRAINABLE_SQL})",
    }
    change_conditions = {
        f"stations_{change}": is_new_version & (F.col("change") == change)
        for change in ("added", "revised")
    }
    by_validity_range = with_classification(versions).groupBy("valid_from", "valid_to")
    range_metrics = by_validity_range.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in change_conditions.items()
        ),
        *(F.expr(count_sql).alias(name) for name, count_sql in count_exprs.items()),
        F.expr("sum(annual_avg) FILTER (WHERE is_romandy) AS regional_traffic"),
        F.expr("count(annual_avg) FILTER (WHERE is_romandy) AS regional_figures"),
        F.max(
            F.when(
                F.col("canton") == canton,
                F.struct(traffic_rank_key("annual_avg"), "station_name"),
            )
        ).alias("busiest"),
    )
    daily_metrics = (
        range_metrics.withColumn(
            "end", F.least("valid_to", run_dates.agg(F.max("run_date")).scalar())
        )
        .filter(F.col("valid_from") <= run_dates.agg(F.max("run_date")).scalar())
        .withColumn("run_date", F.explode(F.sequence("valid_from", "end")))
    )
    is_range_start = F.col("run_date") == F.col("valid_from")
    by_run_date = run_dates.join(daily_metrics, "run_date", "left").groupBy(
        "run_date", "n_files"
    )
    return by_run_date.agg(
        *(
            F.zeroifnull(F.sum(F.when(is_range_start, F.col(name)))).alias(name)
            for name in change_conditions
        ),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_exprs),
        percent(F.sum("stations_ml_usable"), F.sum("total_stations"), 1).alias(
            "pct_ml_usable"
        ),
        safe_divide(F.sum("regional_traffic"), F.sum("regional_figures"), 0).alias(
            "avg_romandy_adt"
        ),
        F.max("busiest")["station_name"].alias("highest_traffic_station"),
    )


def _date_literal(day: date) -> Column:
    """Return a SQL date literal. Unlike a Python value, it reaches Spark unchanged at ``date.min`` and ``date.max``."""
    return F.expr(f"DATE '{day.isoformat()}'")


def _clip_validity_ranges(
    versions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    clipped_bounds = {
        "valid_from": F.greatest("valid_from", _date_literal(start_date)),
        "valid_to": F.least("valid_to", _date_literal(end_date)),
    }
    return versions.withColumns(clipped_bounds).filter("valid_from <= valid_to")
