"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of the same group. Keys must be unique and non-null.

    Rows are range-partitioned to spread large groups across tasks, then materialized so that retried tasks see the
    same partitions. Only a partition's first group can continue from earlier partitions, so there is at most one
    carry-over offset per partition, which makes the offsets small enough to broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    segment_keys = ["_range", *group_cols]
    preceding_frame = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(*group_cols or [F.lit(0)])
        .orderBy("_range")
        .rowsBetween(*preceding_frame)
    )
    offsets_df = (
        partitioned_df.groupBy(*segment_keys)
        .agg(F.sum(value).alias("_total"))
        .select(*segment_keys, F.sum("_total").over(offset_window).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    local_sum = F.sum(value).over(
        Window.partitionBy(*segment_keys)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    prefix_sum = F.coalesce(local_sum, F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return partitioned_df.join(F.broadcast(offsets_df), segment_keys, "left").select(
        *df.columns, prefix_sum.alias(output_col)
    )
