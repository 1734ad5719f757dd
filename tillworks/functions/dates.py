"""Date and time expressions, independent of the system clock and the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, hour, month, timestamp_add, trunc, year


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_number(day: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return year(day) * 12 + month(day)


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` value to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(moment), midnight)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(20,6)")


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum of ``column`` as a scalar subquery that Spark evaluates once."""
    return df.agg(F.max(column)).scalar()


def days_before_latest(df: DataFrame, column: str, days: int) -> Column:
    """Return the latest date minus ``days``. Filters on it are pushed down to the Parquet scan."""
    return df.agg(date_sub(F.max(column), days)).scalar()
