"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal.

    ``F.lit`` alone would interpret a naive datetime in the system time zone.
    """
    return F.lit(None if moment is None else moment.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month, a cheaper grouping key than the month string."""
    return F.trunc(timestamp.cast("date"), "month")


def year_month(timestamp: Column) -> Column:
    """Format a timestamp or date as a year-month string, such as ``2024-03``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the complete 24-hour periods from ``start`` to ``end``."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def calendar_days(start: Column, as_of: date) -> Column:
    """Count the calendar days from ``start`` to ``as_of``, negative if ``as_of`` is earlier."""
    return F.datediff(F.lit(as_of.isoformat()).cast("date"), start.cast("date")).cast(
        "bigint"
    )


def midpoint(start: Column, end: Column) -> Column:
    """Return the midpoint of ``start`` and ``end``, rounded down to the microsecond."""
    # Halving an odd interval rounds up, so subtracting from the end gives the earlier microsecond.
    return end - (end - start) / 2


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00, without time zone conversion."""
    return (
        (timestamp - wall_clock(datetime(1970, 1, 1)))
        .cast("decimal(18,6)")
        .cast("double")
    )
