"""Gaps and islands: collapse dates into maximal runs.

A recursive walk from each range start along "next date" labels every date
with its range start.  The same fixed point falls out of one ordered pass:
flag the dates whose predecessor is missing or too far back, and number the
ranges with a running count of those flags.  Dates are de-duplicated per key
first, so the window sorts at most one row per key and calendar day however
many rows the input holds for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def distinct_dates(df: DataFrame, col: str, by: str | Sequence[str] = ()) -> DataFrame:
    """Distinct non-null ``(by..., col)``."""
    keys = _by(by)
    return df.select(*keys, col).where(F.col(col).isNotNull()).distinct()


def with_previous(df: DataFrame, col: str, by: str | Sequence[str] = (),
                  name: str = "prev_date") -> DataFrame:
    """``LAG(col)`` in date order per key."""
    w = Window.partitionBy(*_by(by)).orderBy(col)
    return df.withColumn(name, F.lag(col).over(w))


def range_starts(df: DataFrame, col: str, by: str | Sequence[str] = (),
                 max_gap_days: int = 1) -> Column:
    """True for a date with no predecessor or one more than ``max_gap_days`` back.

    ``df`` must carry ``prev_date`` (see ``with_previous``).
    """
    return F.col("prev_date").isNull() | (F.datediff(F.col(col), F.col("prev_date")) > max_gap_days)


def label_ranges(df: DataFrame, col: str, by: str | Sequence[str] = (),
                 max_gap_days: int = 1, label: str = "range_start") -> DataFrame:
    """One row per distinct ``(by..., col)`` with the first date of its range."""
    keys = _by(by)
    dates = with_previous(distinct_dates(df, col, keys), col, keys)
    w = Window.partitionBy(*keys).orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    starts = F.when(range_starts(dates, col, keys, max_gap_days), F.col(col))
    return dates.select(*keys, col, F.max(starts).over(w).alias(label))


def date_ranges(df: DataFrame, col: str, by: str | Sequence[str] = (),
                max_gap_days: int = 1, closed_only: bool = False,
                start: str = "range_start", end: str = "range_end",
                count: str | None = None) -> DataFrame:
    """Maximal runs of dates per key in which each date is at most
    ``max_gap_days`` after the previous one.

    Nulls and repeated dates are ignored; a lone date is a one-day range.
    With ``closed_only`` the latest range of each key, which may still grow,
    is left out.  ``count`` names an optional column with the number of
    distinct dates in the range.
    """
    keys = _by(by)
    labelled = label_ranges(df, col, keys, max_gap_days, label=start)
    aggs = [F.max(col).alias(end)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    ranges = labelled.groupBy(*keys, start).agg(*aggs)
    if closed_only:
        latest = Window.partitionBy(*keys)
        ranges = (ranges.withColumn("_latest", F.max(start).over(latest))
                  .where(F.col(start) < F.col("_latest")).drop("_latest"))
    return ranges


def with_days(df: DataFrame, start: str = "range_start", end: str = "range_end",
              name: str = "days") -> DataFrame:
    """Length of a range in days, both ends included."""
    return df.withColumn(name, (F.datediff(F.col(end), F.col(start)) + 1).cast("int"))
