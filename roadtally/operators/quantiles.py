"""Exact order statistics without collecting a group's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer. Here, a first pass builds a
histogram with narrow logarithmic buckets to locate the bucket containing each requested rank, and a second pass sorts
only the distinct values in those buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.literals import sql_literal
from roadtally.operators.joins import join_lookup
from roadtally.operators.running import OrderedGroups, RunningAggregate
from roadtally.sources.scratch import materialize

# A bucket is one unit on this scale, about 0.2% wide. The full range of finite doubles spans under a million buckets.
_BUCKET_SCALE_SQL = "asinh(_value) * 512"

ALL_ROWS = ("true",)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, str],
    subset_filters: Sequence[str] = ALL_ROWS,
) -> DataFrame:
    """Return ``n_values`` and the values at the given ascending ranks for each non-empty group and ``subset``.

    Args:
        df: The input, which is scanned twice. Null values and null keys are ignored.
        keys: The grouping columns; may be empty.
        value_col: The numeric column to rank.
        ranks: Maps each output column to its 1-based rank, as a SQL expression over ``n_values``.
        subset_filters: SQL predicates defining the subsets, indexed from 0. They may overlap and all share the two passes.
    """
    values_df = df.selectExpr(
        *keys,
        f"{value_col} AS _value",
        f"array({', '.join(subset_filters)}) AS _member",
    )
    values_df = values_df.filter("_value IS NOT NULL").selectExpr(
        "*", f"floor({_BUCKET_SCALE_SQL}) AS _bucket"
    )
    # These predicates apply to both buckets and distinct values: each covers "count" values preceded by "_below" smaller ones.
    rank_predicates = {
        name: f"({rank}) BETWEEN _below + 1 AND _below + count"
        for name, rank in ranks.items()
    }
    buckets_df = materialize(
        _histogram(values_df, keys, len(subset_filters)).filter(
            " OR ".join(rank_predicates.values())
        )
    )

    bucket_keys = [*keys, "subset", "_bucket"]
    value_counts_df = (
        join_lookup(
            values_df,
            buckets_df.drop("count"),
            [*keys, "_bucket"],
            spread_by=["_value"],
        )
        .filter("_member[subset]")
        .groupBy(*bucket_keys, "n_values", "_below", "_value")
        .count()
    )
    ordered_groups = OrderedGroups.measure(
        buckets_df,
        bucket_keys,
        ["_value"],
        F.expr(f"floor({_BUCKET_SCALE_SQL} * 1e6)"),
        weight="count",
    )
    return (
        ordered_groups.with_running(
            ordered_groups.readable_twice(value_counts_df),
            _smaller=RunningAggregate("sum", F.col("count")),
        )
        .withColumn("_below", F.expr("_below + coalesce(_smaller, 0)"))
        .groupBy(*keys, "subset", "n_values")
        .agg(
            *(
                F.expr(f"max(_value) FILTER (WHERE {predicate}) AS {name}")
                for name, predicate in rank_predicates.items()
            )
        )
    )


def _histogram(
    values_df: DataFrame, keys: Sequence[str], num_subsets: int
) -> DataFrame:
    """Compute ``count``, the preceding cumulative count ``_below`` and the total ``n_values`` per group, subset and bucket.

    Subsets are counted in separate columns and unpivoted afterwards, so input rows are not duplicated per subset.
    """
    count_columns = [f"_count_{subset}" for subset in range(num_subsets)]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    stats_exprs = (
        f"struct({count_col} AS count, sum({count_col}) OVER ({partition_clause} ORDER BY _bucket) - {count_col} AS _below, "
        f"sum({count_col}) OVER ({partition_clause}) AS n_values)"
        for count_col in count_columns
    )
    return (
        values_df.groupBy(*keys, "_bucket")
        .agg(
            *(
                F.expr(f"count_if(_member[{subset}]) AS {count_col}")
                for subset, count_col in enumerate(count_columns)
            )
        )
        .selectExpr(*keys, "_bucket", f"array({', '.join(stats_exprs)}) AS tallies")
        .selectExpr(*keys, "_bucket", "posexplode(tallies) AS (subset, tally)")
        .select(*keys, "_bucket", "subset", "tally.*")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    subset_filters: Sequence[str] = ALL_ROWS,
) -> DataFrame:
    """Return ``n_values`` and the named quantiles for each group and ``subset``, using linear interpolation."""
    ranks, quantile_exprs = {}, []
    for name, probability in probabilities.items():
        position = f"{sql_literal(float(probability))} * (n_values - 1)"
        ranks |= {
            f"{name}_low": f"floor({position}) + 1",
            f"{name}_high": f"ceil({position}) + 1",
        }
        quantile_exprs.append(
            f"{name}_low + ({position} - floor({position})) * ({name}_high - {name}_low) AS {name}"
        )
    return values_at_ranks(df, keys, value_col, ranks, subset_filters).selectExpr(
        *keys, "subset", "n_values", *quantile_exprs
    )
