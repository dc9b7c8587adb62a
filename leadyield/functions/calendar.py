"""Date arithmetic on timezone-naive values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when, year


def day_of(column: str) -> Column:
    """Cast a date or timestamp column to a date."""
    return col(column).cast("date")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(day) * 12 + F.month(day)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def ceil_to_day(column: str) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    day = day_of(column)
    return when(col(column) == day.cast("timestamp_ntz"), day).otherwise(
        date_add(day, 1)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, treating every day as 24 hours."""
    return (end - start).cast("decimal(24,6)")


def in_months(column: str, months: Collection[date | None]) -> Column:
    """Check whether a month column is in ``months``, where None matches null."""
    month = col(column)
    # Pass dates as strings because PySpark cannot convert dates before the year 1000.
    matches = month.isin(
        [lit(value.isoformat()).cast("date") for value in months if value]
    )
    return matches | month.isNull() if None in months else matches
