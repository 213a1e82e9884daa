"""Calendar helpers for the mart's day-level keys.

Every day in the mart is a UTC calendar day. Spark's ``to_date`` follows the
session time zone, so these helpers work from epoch seconds instead and give
the same answer whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` text key of a date; NULL stays NULL."""
    return F.date_format(_col(d), "yyyyMMdd")


def ts_date_key(ts: Column | str) -> Column:
    """Date key of the UTC day of an instant."""
    return date_key(utc_date(ts))


def sunday_week(d: Column | str) -> Column:
    """Week of the year counted in Sundays: the number of Sundays from 1 January
    up to and including the date, 0-53. Days before the year's first Sunday are
    week 0. This is not the ISO week that ``weekofyear`` returns."""
    d = _col(d)
    # dayofweek is 1 for Sunday; dayofyear - dayofweek + 7 counts to the last Sunday.
    return ((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def date_parts(d: Column | str) -> dict[str, Column]:
    """Month, year and Sunday week of a date as ``bigint`` columns."""
    d = _col(d)
    return {
        "month": F.month(d).cast("bigint"),
        "year": F.year(d).cast("bigint"),
        "week": sunday_week(d),
    }
