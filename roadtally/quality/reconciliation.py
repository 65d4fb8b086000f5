"""Reconciliation checks for values that are published in two places and should match."""

import calendar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.domain import BULLETIN_YEAR, MONTH_COLUMNS, MONTHS
from roadtally.functions.months import month_values
from roadtally.functions.numbers import count_non_null
from roadtally.marts.staging import get_station_adt_rows

# An annual average is a mismatch when it differs from the mean of the monthly values by more than both tolerances.
TOLERANCE_VEHICLES = 1
TOLERANCE_PCT = 1


def reconcile_class_table(annual: DataFrame, vehicle_classes: DataFrame) -> DataFrame:
    """Compare the main and vehicle-class bulletins per station and metric (``ADT``, ``AWT``)."""
    join_keys = ["station_id", "metric_type"]

    def select_totals(bulletin: DataFrame, alias: str) -> DataFrame:
        total_rows = bulletin.filter("metric_type IN ('ADT', 'AWT')").dropDuplicates(
            join_keys
        )
        return total_rows.select(*join_keys, month_values().alias(alias))

    def count_months_where(condition: str) -> Column:
        return F.expr(
            f"array_size(array_remove(zip_with(main, by_class, (a, b) -> ({condition}) IS TRUE), false))"
        )

    diff_metrics = {
        "months_differing": count_months_where("a != b"),
        "months_one_sided": count_months_where("isnull(a) != isnull(b)"),
        "max_abs_diff": F.expr(
            "array_max(zip_with(main, by_class, (a, b) -> abs(a - b)))"
        ),
    }
    status_sql = """CASE
        WHEN by_class IS NULL THEN 'main only'
        WHEN main IS NULL THEN 'classes only'
        WHEN months_differing + months_one_sided = 0 THEN 'equal'
        ELSE 'different'
    END AS status"""
    joined = select_totals(annual, "main").join(
        select_totals(vehicle_classes, "by_class"), join_keys, "full"
    )
    return joined.withColumns(diff_metrics).selectExpr(
        *join_keys, status_sql, *diff_metrics
    )


def find_annual_average_discrepancies(
    annual: DataFrame, year: int = BULLETIN_YEAR
) -> DataFrame:
    """Find stations whose annual average is unpublished, covers missing months, or differs from the day-weighted mean."""
    days_per_month = [calendar.monthrange(year, month)[1] for month in MONTHS]
    weighted_sum_sql = " + ".join(
        f"{num_days} * {column}"
        for num_days, column in zip(days_per_month, MONTH_COLUMNS)
    )
    tolerance_sql = (
        f"greatest({TOLERANCE_VEHICLES}, abs(computed_avg) * {TOLERANCE_PCT} / 100)"
    )
    finding = F.expr(f"""CASE
        WHEN annual_avg IS NULL AND computed_avg IS NOT NULL THEN 'not published'
        WHEN annual_avg IS NOT NULL AND computed_avg IS NULL THEN 'months missing'
        WHEN abs(annual_avg - computed_avg) > {tolerance_sql} THEN 'mismatch'
    END""")
    computed_columns = {
        "months_with_data": count_non_null(MONTH_COLUMNS),
        "computed_avg": F.expr(f"({weighted_sum_sql}) / {sum(days_per_month)}"),
    }
    discrepancies = (
        annual.withColumns(computed_columns)
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )
    return get_station_adt_rows(discrepancies).select(
        "station_id", "months_with_data", "annual_avg", "computed_avg", "finding"
    )
