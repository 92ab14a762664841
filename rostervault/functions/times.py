"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, month, to_date, trunc, year

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_month(time_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(time_col), "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return year(date_col) * 12 + month(date_col)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact elapsed seconds as a decimal with microsecond precision."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)")


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Return a timestamp's fixed-width bucket index, which is non-decreasing over time."""
    elapsed = (col(time_col) - timestamp_ntz_literal(date.min)).cast("bigint")
    return call_function("div", elapsed, lit(bucket_seconds))
