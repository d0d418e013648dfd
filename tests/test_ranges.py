"""Gaps and islands: golden cases and properties."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.operators.ranges import date_ranges, label_ranges

NOV = [dt.date(2018, 11, d) for d in (1, 2, 5, 6, 7, 8, 9, 12, 13)]


def ranges_of(spark, dates, **kw):
    df = spark.createDataFrame([(d,) for d in dates], "dates date")
    out = date_ranges(df, "dates", **kw).orderBy("range_start").collect()
    return [(r.range_start.day, r.range_end.day) for r in out]


def test_worked_example(spark):
    assert ranges_of(spark, NOV) == [(1, 2), (5, 9), (12, 13)]


def test_closed_only_leaves_out_latest_range(spark):
    assert ranges_of(spark, NOV, closed_only=True) == [(1, 2), (5, 9)]


def test_nulls_and_repeats_are_ignored(spark):
    dates = [dt.date(2018, 11, 1), dt.date(2018, 11, 1), None, dt.date(2018, 11, 3)]
    assert ranges_of(spark, dates) == [(1, 1), (3, 3)]


def test_leap_day_joins_the_range(spark):
    dates = [dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "dates date")
    assert date_ranges(df, "dates").count() == 1


def test_no_rows_give_no_ranges(spark):
    df = spark.createDataFrame([], "dates date")
    assert date_ranges(df, "dates").count() == 0


def test_gap_days_bridge_weekends(spark):
    dates = [dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 1, 15)]
    assert ranges_of(spark, dates, max_gap_days=4) == [(5, 8), (15, 15)]


def test_labels_follow_the_walk(spark):
    df = spark.createDataFrame([(d,) for d in NOV], "dates date")
    labels = {r.dates.day: r.range_start.day for r in label_ranges(df, "dates").collect()}
    assert labels == {1: 1, 2: 1, 5: 5, 6: 5, 7: 5, 8: 5, 9: 5, 12: 12, 13: 12}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40)), max_size=40))
def test_ranges_cover_dates_exactly_and_never_touch(spark, points):
    base = dt.date(2024, 1, 1)
    rows = [(k, base + dt.timedelta(days=d)) for k, d in points]
    df = spark.createDataFrame(rows, "k int, d date")
    got = date_ranges(df, "d", "k").collect()
    covered = {(r.k, r.range_start + dt.timedelta(days=i))
               for r in got for i in range((r.range_end - r.range_start).days + 1)}
    assert covered == set(rows)
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.range_start, r.range_end))
    for spans in by_key.values():
        spans.sort()
        for (_, end), (start, _) in zip(spans, spans[1:]):
            assert (start - end).days > 1
