"""Size-aware joins that broadcast small tables and otherwise salt hot keys to handle skew."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.key_filter import KeyFilter
from roadtally.operators.limits import BROADCAST_BYTES, MAX_HOT_KEYS, ROWS_PER_TASK
from roadtally.sources.scratch import materialize

# Nested values are sized by their JSON length, where an eight-byte number can be as short as two characters.
_BYTES_PER_JSON_CHARACTER = 4
_SIZE_CACHE: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts_df`` to a ``lookup_df`` with few rows per key; ``how`` is ``inner`` or ``left``.

    The lookup's size is estimated first. A small lookup is broadcast, which avoids shuffling the facts. Otherwise,
    the hot keys of ``facts_df`` are salted with a hash of the ``spread_by`` columns to split them across tasks.
    Adaptive query execution cannot be relied on for this: it skips skew join optimisation when an adjacent
    aggregation shares the join's partitioning, and it is disabled in stateful streaming queries.

    Detecting hot keys costs an extra pass over the facts. Leave ``spread_by`` empty if the keys cannot be skewed.
    A shuffle hash join then avoids the sort too, provided each lookup partition fits the broadcast threshold.
    """
    if _estimate_size_bytes(lookup_df) <= BROADCAST_BYTES.of(facts_df):
        return facts_df.join(F.broadcast(lookup_df), list(join_keys), how)
    if not spread_by:
        partition_bytes = _estimate_size_bytes(lookup_df) / int(
            facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return facts_df.join(
            (
                lookup_df.hint("shuffle_hash")
                if partition_bytes <= BROADCAST_BYTES.of(facts_df)
                else lookup_df
            ),
            list(join_keys),
            how,
        )

    hot_keys_df = (
        facts_df.groupBy(*join_keys)
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    required_tasks = F.ceil(F.col("count") / ROWS_PER_TASK.of(facts_df))
    salt_counts_df = F.broadcast(
        materialize(hot_keys_df.select(*join_keys, required_tasks.alias("_tasks")))
    )
    num_salts = F.coalesce("_tasks", F.lit(1))
    salted_facts_df = facts_df.join(salt_counts_df, list(join_keys), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated_lookup_df = lookup_df.join(
        salt_counts_df, list(join_keys), "left"
    ).withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        salted_facts_df.drop("_tasks")
        .join(replicated_lookup_df.drop("_tasks"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def join_sparse(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run :func:`join_lookup` on materialized facts that are mostly unmatched, shuffling only the rows that may match."""
    if _estimate_size_bytes(lookup_df) <= BROADCAST_BYTES.of(facts_df):
        return join_lookup(facts_df, lookup_df, join_keys, spread_by, how)

    lookup_keys_df = lookup_df.select(
        *(
            F.col(name).try_cast(facts_df.schema[name].dataType).alias(name)
            for name in join_keys
        )
    )
    candidates_df, unmatched_df = KeyFilter.of(lookup_keys_df).split(facts_df)
    joined_df = join_lookup(candidates_df, lookup_df, join_keys, spread_by, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the cached size estimate fits the broadcast threshold. For joins without key skew."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= BROADCAST_BYTES.of(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's cached size estimate fits the broadcast threshold."""
    return _estimate_size_bytes(df) <= BROADCAST_BYTES.of(df)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate an upper bound on the DataFrame's size in a hash table. The result is cached per DataFrame."""
    if df not in _SIZE_CACHE:
        row_size_exprs = [str(32 + 16 * len(df.columns))]
        for name, dtype in df.dtypes:
            if dtype in ("string", "binary"):
                row_size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
            elif "<" in dtype:
                row_size_exprs.append(
                    f"coalesce({_BYTES_PER_JSON_CHARACTER}L * octet_length(to_json(`{name}`)), 0)"
                )
        _SIZE_CACHE[df] = df.selectExpr(
            f"coalesce(sum({' + '.join(row_size_exprs)}), 0)"
        ).collect()[0][0]
    return _SIZE_CACHE[df]
