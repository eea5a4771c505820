"""Date and timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    month,
    quarter,
    trunc,
    unix_seconds,
    year,
)

_SECONDS_PER_UNIT = {"second": 1, "hour": 3_600, "day": 86_400}


def date_key(date: Column) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def sunday_week_of_year(date: Column) -> Column:
    """Return the week of the year. Unlike ISO ``weekofyear``, weeks start on Sunday and week 1 contains 1 January."""
    return (
        floor((dayofyear(date) + dayofweek(trunc(date, "year")) - 2) / 7).cast("int")
        + 1
    )


def fiscal_year(date: Column, start_month: int) -> Column:
    """Return the fiscal year, named for the calendar year in which it ends."""
    return year(_shift_to_fiscal_calendar(date, start_month))


def fiscal_quarter(date: Column, start_month: int) -> Column:
    """Return the fiscal quarter, from 1 to 4."""
    return quarter(_shift_to_fiscal_calendar(date, start_month))


def _shift_to_fiscal_calendar(date: Column, start_month: int) -> Column:
    return add_months(date, (13 - start_month) % 12)


def count_time_boundaries(unit: str, start: Column, end: Column) -> Column:
    """Count the UTC second, hour or day boundaries between two timestamps: 10:59 to 11:01 counts as one hour."""
    return _units_since_epoch(unit, end) - _units_since_epoch(unit, start)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_units_since_epoch("day", timestamp).cast("int"))


def _units_since_epoch(unit: str, timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / _SECONDS_PER_UNIT[unit])
