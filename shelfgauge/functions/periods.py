"""Helpers for dates, ``YYYYMM`` periods and durations, independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, lit, lpad, make_date, make_dt_interval, when

_GREGORIAN_START = date(1583, 1, 1)
_MONTH_PATTERN = r"^(?!0000)\d{4}(0[1-9]|1[0-2])\z"


def timestamp_literal(value: date) -> Column:
    """Convert a datetime or date to a ``timestamp_ntz`` literal. Dates map to midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_in_dates(date_col: Column, dates: Collection[date]) -> Column:
    """Check whether ``date_col`` is in ``dates``, allowing predicate pushdown where possible.

    Pushed-down dates are converted through Java's legacy calendar, which rejects or shifts some
    pre-Gregorian dates. For a mistyped year such as 0026, the scan therefore reads all
    pre-Gregorian dates, which are then compared as strings.
    """
    gregorian_dates = [day for day in dates if day >= _GREGORIAN_START]
    if len(gregorian_dates) == len(dates):
        return date_col.isin(gregorian_dates)
    string_match = date_col.cast("string").isin([day.isoformat() for day in dates])
    return (
        date_col.isin(gregorian_dates) | (date_col < _GREGORIAN_START)
    ) & string_match


def month_key(value: Column) -> Column:
    """Format a date or timestamp column as ``YYYYMM``."""
    date_col = value.cast("date")
    return lpad((F.year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def month_key_from_date(day: date) -> str:
    """Format a Python date as ``YYYYMM``, matching ``month_key``."""
    return f"{day.year:04d}{day.month:02d}"


def month_range(start: date, end: date) -> list[str]:
    """Return the month keys from ``start`` to ``end``, inclusive."""
    ordinals = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [
        month_key_from_date(date(ordinal // 12, ordinal % 12 + 1, 1))
        for ordinal in ordinals
    ]


def is_month(period: Column) -> Column:
    """Check whether a period is a calendar month. The index feed also has quarters and years."""
    return period.rlike(_MONTH_PATTERN)


def mid_month(period: Column) -> Column:
    """Return the 15th of a ``YYYYMM`` period as its reference date, or null for other periods."""
    year = period.substr(1, 4).try_cast("int")
    month = period.substr(5, 2).try_cast("int")
    return when(is_month(period), make_date(year, month, lit(15)))


def month_number(period: Column) -> Column:
    """Convert a ``YYYYMM`` period to an ordinal, so that consecutive months differ by one."""
    return period.substr(1, 4).try_cast("int") * 12 + period.substr(5, 2).try_cast(
        "int"
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")
