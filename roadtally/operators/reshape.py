"""Reshape bulletin data between one row per metric, one row per station and one row per month."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def pivot_metrics(
    bulletin_df: DataFrame, **column_specs: tuple[str, Column]
) -> DataFrame:
    """Pivot to one row per station. Each ``name=(metric, value)`` adds a column with ``value`` from that metric's row.

    A single aggregation replaces a self-join per metric, and duplicate rows are collapsed before the shuffle.
    A column is null for stations without that metric.
    """
    metric_type = F.col("metric_type")
    agg_exprs = [
        F.first(F.when(metric_type == metric, value), ignorenulls=True).alias(name)
        for name, (metric, value) in column_specs.items()
    ]
    selected_metrics = sorted({metric for metric, _ in column_specs.values()})
    return (
        bulletin_df.filter(metric_type.isin(selected_metrics))
        .groupBy("station_id")
        .agg(*agg_exprs)
    )


def explode_months(
    df: DataFrame, passthrough_columns: Sequence[str], array_columns: Sequence[str]
) -> DataFrame:
    """Explode each row into 12 with ``passthrough_columns``, ``month_num`` and that month's element of each array.

    Months with null readings are kept, and a null array produces 12 null readings.
    """
    months_df = df.selectExpr(
        *passthrough_columns, *array_columns, "explode(sequence(1, 12)) AS month_num"
    )
    return months_df.selectExpr(
        *passthrough_columns,
        "month_num",
        *(f"element_at({name}, month_num) AS {name}" for name in array_columns),
    )
