"""Deterministic, size-bounded sampling for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pre-filter to this multiple of the sample size so the cost of the final sort does not grow with the table.
OVERSAMPLING_FACTOR = 1.25


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a number between 0 and 1."""
    return hash_col.cast("double") / 2.0**64 + 0.5


def bounded_sample(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``hash_col``, or all rows if there are no more than ``size``."""
    fraction = (OVERSAMPLING_FACTOR * size + 100) / max(df.count(), 1)
    return df.filter(uniform(hash_col) <= F.lit(fraction)).orderBy(hash_col).limit(size)
