"""Build the station dimension and the monthly fact table.

Each station is defined by its ``ADT`` row in the main bulletin. Rows with the same station and metric are treated as
duplicates and counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.domain import METRICS, MONTH_COLUMNS
from roadtally.functions.months import month_labels, month_values
from roadtally.functions.numbers import count_non_null_sql
from roadtally.functions.stations import (
    ESTIMATE_NOTE_SQL,
    IN_REGION_SQL,
    ROAD_CATEGORY_SQL,
    WINTER_NOTE_SQL,
)
from roadtally.operators.reshape import explode_months

# Dimension columns are defined as SQL strings so that the table and the view share one definition.
_CLASSIFICATION_EXPRS = {
    "road_category": ROAD_CATEGORY_SQL,
    "is_romandy": IN_REGION_SQL,
    "months_with_data": count_non_null_sql(MONTH_COLUMNS),
}
_PROFILE_EXPRS = {
    "station_id": "station_id",
    "station_name": "station_name",
    "station_name_clean": r"regexp_replace(station_name, r'(?sU)\s*\(.*\)\s*\z', '')",
    "canton": "canton",
    "road": "road",
    **_CLASSIFICATION_EXPRS,
}
_ANNUAL_EXPRS = {"annual_adt": "annual_avg"}
_NOTE_FLAG_EXPRS = {
    "has_data_gaps": "count(*) > 0",
    "has_winter_closing": f"bool_or({WINTER_NOTE_SQL})",
    "has_estimated_months": f"bool_or({ESTIMATE_NOTE_SQL})",
}
_DIMENSION_COLUMNS = [
    *_PROFILE_EXPRS,
    *(f"coalesce({flag}, false) AS {flag}" for flag in _NOTE_FLAG_EXPRS),
    *_ANNUAL_EXPRS,
]

_FACT_COLUMNS = ["station_id", "station_name", "canton", "road", "metric_type"]


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def stations_view_sql(order_by: Sequence[str] = ()) -> str:
    """Return the dimension's SQL over ``{annual}`` and ``{notes}``; ``order_by`` selects each station's latest row."""
    row_struct = (
        f"struct({', '.join(_alias_expressions(_PROFILE_EXPRS | _ANNUAL_EXPRS))})"
    )
    dedup_expr = (
        f"max_by({row_struct}, struct({', '.join(order_by)}))"
        if order_by
        else f"any_value({row_struct})"
    )
    return f"""
        SELECT {", ".join(_DIMENSION_COLUMNS)}
        FROM (SELECT own.* FROM (SELECT {dedup_expr} AS own FROM {{annual}} WHERE metric_type = 'ADT' GROUP BY station_id))
        LEFT JOIN (SELECT station_id, {", ".join(_alias_expressions(_NOTE_FLAG_EXPRS))} FROM {{notes}} GROUP BY station_id)
        USING (station_id)
    """


def get_station_adt_rows(annual: DataFrame) -> DataFrame:
    """Return ``ADT`` rows deduplicated by station. Apply filters first so that they are pushed down to the scan."""
    return annual.filter("metric_type = 'ADT'").dropDuplicates(["station_id"])


def with_classification(adt_rows: DataFrame) -> DataFrame:
    """Add road category, region and completeness columns to ``ADT`` rows."""
    return adt_rows.selectExpr("*", *_alias_expressions(_CLASSIFICATION_EXPRS))


def station_profiles(annual: DataFrame) -> DataFrame:
    """Return the station dimension without the note flags."""
    return get_station_adt_rows(
        annual.selectExpr(
            "metric_type", *_alias_expressions(_PROFILE_EXPRS | _ANNUAL_EXPRS)
        )
    ).drop("metric_type")


def aggregate_note_flags(notes: DataFrame) -> DataFrame:
    """Aggregate notes into per-station flags for data gaps, winter closures and estimates."""
    return notes.groupBy("station_id").agg(
        *map(F.expr, _alias_expressions(_NOTE_FLAG_EXPRS))
    )


def stations(annual: DataFrame, notes: DataFrame) -> DataFrame:
    """Build the station dimension: cleaned name, road category, region, completeness and note flags."""
    return (
        station_profiles(annual)
        .join(aggregate_note_flags(notes), "station_id", "left")
        .selectExpr(*_DIMENSION_COLUMNS)
    )


def monthly_traffic(annual: DataFrame) -> DataFrame:
    """Build the fact table: one row per station, published metric and month, including null readings.

    Classification columns come from each station's ``ADT`` row. They are filled in before unpivoting, over a window
    of at most nine rows, so the long-format result (12x the rows) is never shuffled or sorted.
    """
    wide_rows = _build_fact_rows(
        annual.filter(F.col("metric_type").isin(*METRICS))
        .select(*_FACT_COLUMNS, *MONTH_COLUMNS)
        .distinct()
    )
    classification_cols = {
        name: F.expr(
            f"max(if(metric_type = 'ADT', {name}, NULL)) OVER (PARTITION BY station_id)"
        )
        for name in _CLASSIFICATION_EXPRS
    }
    return _explode_fact_rows(
        wide_rows.withColumns(classification_cols).filter(
            "months_with_data IS NOT NULL"
        )
    )


def pivot_to_bulletin(monthly: DataFrame) -> DataFrame:
    """Pivot the fact table back to one column per month.

    The months of each station and metric are co-located, so partial aggregation combines them before the shuffle.
    """
    month_aggs = (
        f"max(adt_value) FILTER (WHERE month_num = {n}) AS {name}"
        for n, name in enumerate(MONTH_COLUMNS, 1)
    )
    return monthly.groupBy(*_FACT_COLUMNS).agg(*map(F.expr, month_aggs))


def refresh_completeness(dimension: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return the station dimension with ``months_with_data`` updated from the fact table."""
    counts = monthly.filter("metric_type = 'ADT' AND month_num = 1").select(
        "station_id", "months_with_data"
    )
    return (
        dimension.drop("months_with_data")
        .join(counts, "station_id")
        .select(dimension.columns)
    )


def station_readings(annual: DataFrame) -> DataFrame:
    """Return the ``ADT`` rows of :func:`monthly_traffic` without reading the other metrics."""
    return _explode_fact_rows(get_station_adt_rows(_build_fact_rows(annual)))


def _build_fact_rows(annual: DataFrame) -> DataFrame:
    return annual.withColumn("adt_value", month_values()).selectExpr(
        *_FACT_COLUMNS, *_alias_expressions(_CLASSIFICATION_EXPRS), "adt_value"
    )


def _explode_fact_rows(wide_rows: DataFrame) -> DataFrame:
    id_cols = [*_FACT_COLUMNS, *_CLASSIFICATION_EXPRS]
    return explode_months(wide_rows, id_cols, ["adt_value"]).select(
        *id_cols, "month_num", *month_labels(), "adt_value"
    )
