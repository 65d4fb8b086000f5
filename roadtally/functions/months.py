"""Column expressions that collect the twelve month columns into an array and derive labels from ``month_num``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.domain import MONTH_COLUMNS, MONTH_NAMES, SEASONS
from roadtally.functions.literals import sql_list


def month_values() -> Column:
    """Return a bulletin row's monthly readings as an array, starting with January."""
    return F.expr(f"array({', '.join(MONTH_COLUMNS)})")


def month_name(month_col: str = "month_num") -> Column:
    """Return the full English name for a month number."""
    return F.expr(f"element_at(array({sql_list(MONTH_NAMES)}), {month_col})")


def quarter() -> Column:
    """Return the quarter label (``Q1`` to ``Q4``) for ``month_num``."""
    return F.expr(
        "element_at(array('Q1', 'Q2', 'Q3', 'Q4'), int((month_num + 2) div 3))"
    )


def season() -> Column:
    """Return the meteorological season for ``month_num``; winter is December to February."""
    return F.expr(f"array({sql_list(SEASONS)})[int(month_num % 12 div 3)]")


def month_labels() -> list[Column]:
    """Return the ``month_name``, ``quarter`` and ``season`` columns."""
    return [
        month_name().alias("month_name"),
        quarter().alias("quarter"),
        season().alias("season"),
    ]
