"""Arithmetic helpers that handle nulls and division by zero."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.functions.literals import sql_literal


def safe_divide(
    numerator: Column | str, divisor: Column | str, decimals: int | None = None
) -> Column:
    """Divide, returning null for a zero divisor. If ``decimals`` is set, round half away from zero."""
    quotient = F.try_divide(numerator, divisor)
    return quotient if decimals is None else F.round(quotient, decimals)


def percent(
    part: Column | str, total: Column | str, decimals: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``.

    Multiplying first leaves only one inexact floating-point operation, so an exact tie such as 12.35 rounds correctly.
    """
    return safe_divide(
        (F.col(part) if isinstance(part, str) else part) * 100.0, total, decimals
    )


def count_non_null_sql(columns: Sequence[str]) -> str:
    """Return the SQL expression for :func:`count_non_null`, for use in views."""
    return " + ".join(f"int({column} IS NOT NULL)" for column in columns)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return F.expr(count_non_null_sql(columns))


def sum_non_null(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of the non-null values, or 0 if all are null."""
    return F.expr(" + ".join(f"coalesce({column}, 0D)" for column in columns))


def mean_non_null(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    return safe_divide(sum_non_null(columns), count_non_null(columns))


def bucketize(column: str, upper_bounds: Mapping[float, str], default: str) -> Column:
    """Return the label of the first upper bound that exceeds the value. Other values and nulls get ``default``."""
    cases = " ".join(
        f"WHEN {column} < {sql_literal(bound)} THEN {sql_literal(label)}"
        for bound, label in upper_bounds.items()
    )
    return F.expr(f"CASE {cases} ELSE {sql_literal(default)} END")
