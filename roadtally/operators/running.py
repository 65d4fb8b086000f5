"""Running aggregates over ordered groups, with skew handling for groups too large for one task.

A window partitioned by the group key sorts each group in one task. That is the best plan for normal-sized groups, so
they use it. A hot key is instead split into segments along its sort order. Each segment is aggregated to one row, a
window over those rows computes the aggregate of all preceding segments, and the result is prepended to the segment's
own window as a carry-in row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadtally.functions.literals import sql_list
from roadtally.operators.limits import MAX_HOT_KEYS, ROWS_PER_TASK
from roadtally.sources.scratch import materialize

_AGGREGATE_FUNCTIONS = {
    "sum": F.sum,
    "min": F.min,
    "nearest": lambda column: F.last(column, ignorenulls=True),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows strictly before the current row, or strictly after it with ``ahead``.

    Nulls are ignored. ``nearest`` returns the closest non-null value, which supports forward fill, lag and lead.
    """

    fold: Literal["sum", "min", "nearest"]
    value: Column
    ahead: bool = False

    def of_segment(self, column: str, order: Sequence[str]) -> Column:
        """Return the aggregate expression for a whole segment."""
        if self.fold != "nearest":
            return _AGGREGATE_FUNCTIONS[self.fold](column)
        agg_function = "min_by" if self.ahead else "max_by"
        return F.expr(
            f"{agg_function}({column}, CASE WHEN {column} IS NOT NULL THEN struct({', '.join(order)}) END)"
        )

    def over(
        self,
        column: str,
        window: WindowSpec,
        order: Sequence[str],
        *leading_order: Column,
    ) -> Column:
        """Return the window expression over the rows that precede the current row in the aggregate's sort direction."""
        direction = F.desc if self.ahead else F.asc
        preceding_window = window.orderBy(
            *leading_order, *map(direction, order)
        ).rowsBetween(Window.unboundedPreceding, -1)
        return _AGGREGATE_FUNCTIONS[self.fold](column).over(preceding_window)


@dataclass(frozen=True)
class OrderedGroups:
    """The grouping keys, sort order and hot keys used to compute running aggregates.

    Attributes:
        keys: The grouping columns. May be empty; null is treated as a regular key value.
        order: Columns that sort the rows of a group without ties.
        segment: An integer that is non-decreasing along ``order``, such as a line's page number. For a hot key, a task
            sorts at most one segment's rows, or one row per segment. If omitted, hot keys are range-partitioned
            first, which costs a shuffle but splits them evenly regardless of how their rows are distributed.
        large: The hashes of the hot keys, at most ``MAX_HOT_KEYS``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    segment: Column | None
    large: Sequence[int]

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        segment: Column | None = None,
        weight: str = "1",
    ) -> Self:
        """Detect hot keys, reading only the keys. Each row counts ``weight`` times, so input may be pre-aggregated."""
        group_sizes = rows.groupBy(F.expr(_key_hash_sql(keys))).agg(
            F.expr(f"sum({weight}) AS size")
        )
        hot_keys = (
            group_sizes.filter(F.col("size") > ROWS_PER_TASK.of(rows))
            .orderBy(F.desc("size"))
            .limit(MAX_HOT_KEYS)
        )
        return cls(
            keys, order, segment, [key_hash for key_hash, _ in hot_keys.collect()]
        )

    def with_running(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add or replace the named columns with running aggregates. If there are hot keys, ``rows`` is read again."""

        def build_window_columns(
            window: WindowSpec, order: Sequence[str], *leading_order: Column
        ) -> dict[str, Column]:
            return {
                name: aggregate.over(name, window, order, *leading_order)
                for name, aggregate in aggregates.items()
            }

        value_columns = {
            name: aggregate.value for name, aggregate in aggregates.items()
        }
        group_window = Window.partitionBy(*self.keys)
        segment_window = Window.partitionBy(*self.keys, "_segment")
        if not self.large:
            return rows.withColumns(value_columns).withColumns(
                build_window_columns(group_window, self.order)
            )

        is_hot_key = F.expr(f"{_key_hash_sql(self.keys)} IN ({sql_list(self.large)})")
        rows = self._segmented(rows, is_hot_key).withColumns(value_columns)
        carry_rows = (
            rows.filter(is_hot_key)
            .groupBy(*self.keys, "_segment")
            .agg(
                *(
                    aggregate.of_segment(name, self.order).alias(name)
                    for name, aggregate in aggregates.items()
                )
            )
            .withColumns(
                build_window_columns(group_window, ["_segment"])
                | {"_carry": F.lit(True)}
            )
        )
        return (
            rows.unionByName(carry_rows, allowMissingColumns=True)
            .withColumns(
                build_window_columns(
                    segment_window, self.order, F.desc_nulls_last("_carry")
                )
            )
            .filter("_carry IS NULL")
            .drop("_segment", "_carry")
        )

    def readable_twice(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive input if :meth:`with_running` would otherwise recompute it."""
        return materialize(rows) if self.large else rows

    def _segmented(self, rows: DataFrame, is_hot_key: Column) -> DataFrame:
        """Add ``_segment`` to hot-key rows. Range partitions are materialized to keep task retries deterministic."""
        if self.segment is not None:
            return rows.withColumn("_segment", F.when(is_hot_key, self.segment))
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_rows = rows.filter(is_hot_key).repartitionByRange(
            num_partitions, *self.keys, *self.order
        )
        hot_rows = materialize(hot_rows.withColumn("_segment", F.spark_partition_id()))
        return rows.filter(~is_hot_key).unionByName(hot_rows, allowMissingColumns=True)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"
