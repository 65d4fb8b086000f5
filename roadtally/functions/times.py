"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def elapsed_microseconds(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed between two timestamp columns."""
    return F.expr(f"unix_micros({end_col}) - unix_micros({start_col})")


def time_bucket(timestamp_col: str, interval: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing the timestamp."""
    interval_us = to_microseconds(interval)
    return F.expr(
        f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {interval_us})) div {interval_us}"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        time_bucket(timestamp_col, timedelta(days=1)).cast("int")
    )


def parse_date(column: str) -> Column:
    """Parse a date in strict ``dd.MM.yyyy`` format, returning null if it is malformed or invalid."""
    is_well_formed = F.col(column).rlike(r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z")
    iso_date = F.expr(
        f"concat_ws('-', substr({column}, 7, 4), substr({column}, 4, 2), substr({column}, 1, 2))"
    )
    return F.when(is_well_formed, iso_date.try_cast("date"))


def parse_timestamp(column: str) -> Column:
    """Parse a UTC timestamp like ``2025-03-30T09:52:59`` with up to six fractional digits; return null if invalid."""
    is_well_formed = F.col(column).rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
    )
    return F.when(is_well_formed, F.concat(column, F.lit("Z")).try_cast("timestamp"))
