"""Date rules: dates written in file names, lookback windows and month spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.text import col


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal, or the column itself."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """A timestamp literal read as wall-clock time in the session zone."""
    if isinstance(value, Column):
        return value
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.to_timestamp(F.lit(text))


def filename_date(c: str | Column) -> Column:
    """The first run of eight digits in a file name read as ``yyyyMMdd``.

    Null when there is no such run or it is not a real calendar date.
    """
    digits = F.regexp_extract(col(c), r"[0-9]{8}", 0)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def feed_of(c: str | Column) -> Column:
    """The data feed a dated file belongs to: the name up to its first run of
    eight digits, without the trailing ``_`` (``XAAA_tradevol``)."""
    return F.regexp_replace(F.regexp_extract(col(c), r"^(.*?)[0-9]{8}", 1), "_$", "")


def cutoff(as_of: str | dt.date | Column, days: int) -> Column:
    """``as_of`` minus ``days`` days: the first day of the lookback window."""
    return F.date_sub(as_date(as_of), days)


def period_status(year: str | Column, month: str | Column,
                  as_of: str | dt.date | Column) -> Column:
    """``future_year``, ``future_month`` or ``valid`` for a year and month."""
    y, m, a = col(year), col(month), as_date(as_of)
    return (F.when(y > F.year(a), F.lit("future_year"))
            .when((y == F.year(a)) & (m > F.month(a)), F.lit("future_month"))
            .otherwise(F.lit("valid")))


def year_text(c: str | Column) -> Column:
    """Four-digit year as text."""
    return F.date_format(col(c), "yyyy")


def month_text(c: str | Column) -> Column:
    """Two-digit month, ``03``."""
    return F.date_format(col(c), "MM")


def month_name(c: str | Column) -> Column:
    """English month name, ``March``."""
    return F.date_format(col(c), "MMMM")


def month_spine(as_of: str | Column, days: int) -> Column:
    """Array of first days of the months touching the lookback window, from
    the month of ``as_of`` backwards: a month is kept while its last day is on
    or after the cutoff."""
    a = col(as_of)
    return F.sequence(F.trunc(a, "month"), F.trunc(F.date_sub(a, days), "month"),
                      F.expr("INTERVAL -1 MONTH"))
