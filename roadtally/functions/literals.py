"""Inline small constant lists and lookups as SQL expressions, avoiding a join or broadcast."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value: str | int | float) -> str:
    """Format a Python constant as a Spark SQL literal, preserving full float precision."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def sql_list(values: Iterable[str | int | float]) -> str:
    """Format constants as a comma-separated list of Spark SQL literals."""
    return ", ".join(map(sql_literal, values))


def map_lookup(column: str, mapping: Mapping) -> Column:
    """Look up the column's value in ``mapping``, returning null if the key is missing."""
    entries = ", ".join(sql_list(entry) for entry in mapping.items())
    return F.expr(f"try_element_at(map({entries}), {column})" if mapping else "NULL")
