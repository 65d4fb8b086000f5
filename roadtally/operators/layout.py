"""Repartitioning strategies that make seeded algorithms reproducible or bound per-task memory."""

import math

from pyspark.sql import DataFrame

from roadtally.operators.limits import MAX_IN_MEMORY_ROWS
from roadtally.sources.scratch import materialize

MIN_PARTITIONS = 3
# On every training pass each partition sends its own histograms and task result, however few rows it has. To limit
# that overhead, only the first few partitions are small; more are added once those reach ROWS_PER_PARTITION.
SMALL_PARTITIONS = 6
ROWS_PER_SMALL_PARTITION = 4_000
ROWS_PER_PARTITION = 300_000
MAX_PARTITIONS = 8_192


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` with a partitioning and row order that depend only on the data. ``key`` must be unique.

    Spark ML generates random numbers per partition, so a seed only reproduces a result if the layout is the same
    regardless of cluster size, input file splits and task retries.
    """
    row_count = df.count()
    num_small_partitions = min(
        math.ceil(row_count / ROWS_PER_SMALL_PARTITION), SMALL_PARTITIONS
    )
    num_partitions = min(
        max(
            MIN_PARTITIONS,
            num_small_partitions,
            math.ceil(row_count / ROWS_PER_PARTITION),
        ),
        MAX_PARTITIONS,
    )
    return materialize(df.repartition(num_partitions, key).sortWithinPartitions(key))


def repartition_by_row_count(df: DataFrame, key: str, max_row_count: int) -> DataFrame:
    """Hash-partition by ``key``, scaling the partition count with ``max_row_count``, an upper bound on the input size.

    Aggregations, windows and joins on the key reuse this shuffle. Their own shuffles would be capped at
    ``spark.sql.shuffle.partitions``, because adaptive query execution only coalesces those partitions.
    """
    num_tasks = math.ceil(max_row_count / MAX_IN_MEMORY_ROWS.of(df))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores * math.ceil(num_tasks / num_cores), key)
        if num_tasks > 1
        else df
    )
