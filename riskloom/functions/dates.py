"""Date and timestamp helpers, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def days_before(as_of: date, date_col: str) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative for dates after ``as_of``."""
    return F.datediff(F.lit(as_of), date_col)


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(to_calendar_date(timestamp_col), "month")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day).cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(19, 6)") * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def daily_range_window(
    partition_col: str, date_col: str = "transaction_date"
) -> WindowSpec:
    """Return a window partitioned by ``partition_col`` whose ``rangeBetween`` bounds are in calendar days.

    Apply it to daily aggregates, not raw rows, so that even a hot key has at most one row per day.
    """
    return Window.partitionBy(partition_col).orderBy(F.unix_date(date_col))


def get_month_ends(end_date: date, count: int) -> list[date]:
    """Return the last ``count`` month ends on or before ``end_date``, oldest first."""
    month_ends = []
    cursor = end_date + timedelta(days=1)
    for _ in range(count):
        cursor = cursor.replace(day=1) - timedelta(days=1)
        month_ends.append(cursor)
    return month_ends[::-1]
