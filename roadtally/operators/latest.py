"""Deduplicate rows, keeping the latest for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by`` (nulls first), plus the named aggregates.

    Uses an aggregation rather than a ranking window: partial aggregation reduces each task to one row per key
    before the shuffle, so a hot key costs no more than any other. It also works on streaming DataFrames.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, *aggregates)
    ]
    latest_row = F.expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS _winner"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )
