"""Calendar helpers that do not depend on the session time zone or ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(year: Column, month: Column) -> Column:
    """First day of a month, NULL where year or month is out of range."""
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def days_in_month(year: str | Column, month: str | Column) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.dayofmonth(F.last_day(month_start(y, m)))


def local_date(year: str | Column = "year", month: str | Column = "month", day: str | Column = "day") -> Column:
    """The delivered local date, NULL when a part is NULL or the parts form no date.

    Built from range checks instead of ``make_date`` on raw parts, so that an
    impossible date gives NULL under ANSI mode too.
    """
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day) if isinstance(day, str) else day
    first = month_start(y, m)
    ok = d.between(1, F.dayofmonth(F.last_day(first)))
    return F.when(ok, F.date_add(first, d - 1))


def utc_month(ts: str | Column) -> Column:
    """yyyymm of a timestamp's UTC date as an integer (202401 for January 2024)."""
    d = utc_date(ts)
    return F.year(d) * 100 + F.month(d)
