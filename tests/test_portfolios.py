"""Worth of portfolios and correlation of their symbols. Positions and quotes are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.portfolios import VALUES_SQL, correlations, portfolio_values, values_by_day
from tests.conftest import assert_same_rows, duck_for, make_table

DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8)]


def quotes(spark, prices):
    """Quotes by symbol, one price per day of ``DAYS``; None stands for a missing row."""
    return make_table(spark, "daily_quotes", [
        {"symbol": symbol, "quote_date": day, "close": price, "adj_close": price, "fetched_at": dt.datetime(2024, 2, 1)}
        for symbol, row in prices.items() for day, price in zip(DAYS, row) if price is not None])


def positions(spark, rows):
    return make_table(spark, "holdings", [dict(zip(("portfolio_id", "symbol", "added_at", "shares"), row)) for row in rows])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_values_equal_sql(request, spark, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(portfolio_values(spark, base).withColumn("value", F.round("value", 6)), duck_for(base),
                     f"SELECT * REPLACE (round(value, 6) AS value) FROM ({VALUES_SQL})")


def test_positions_count_from_their_day_at_the_latest_price(spark):
    held = positions(spark, [
        ("P", "a ", None, 2.0), ("P", "A", dt.datetime(2024, 1, 4, 23), 1.0), ("P", "B", None, 10.0), ("P", "gone", None, 1.0),
        ("P", "A", None, float("nan")), ("P", "A", None, None), ("P", None, None, 5.0), ("Q", "gone", None, 1.0)])
    got = values_by_day(held, quotes(spark, {"A": [5.0, None, 6.0, float("nan"), 7.0], "B": [None, 1.0, 0.0, None, None]}))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("P", DAYS[0], 10.0, 1, 2), ("P", DAYS[1], 20.0, 2, 1), ("P", DAYS[2], 28.0, 2, 1),
        ("P", DAYS[3], 28.0, 2, 1), ("P", DAYS[4], 31.0, 2, 1)]
    assert values_by_day(held.limit(0), quotes(spark, {"A": [1.0]})).count() == 0
    assert values_by_day(held, quotes(spark, {})).count() == 0


@pytest.mark.parametrize("block", [1, 128])
def test_correlation_needs_common_days_and_change(spark, block):
    held = positions(spark, [("P", s, None, 1.0) for s in ("A", "a", "B", "C", "D", "E")] + [("Q", "A", None, 1.0), ("Q", "B", None, 1.0), ("R", "F", None, 1.0)])
    prices = quotes(spark, {"A": [1.0, 2.0, 2.0, 3.0, 3.0], "B": [2.0, 4.0, 4.0, 6.0, 6.0], "C": [5.0] * 5,
                            "D": [1.0, None, 1.0, None, 1.0], "F": [1.0, 2.0, 1.0, 2.0, 1.0]})
    got = {(r.symbol_a, r.symbol_b): (r.portfolios, r.days, r.correlation) for r in correlations(held, prices, block).collect()}
    assert len(got) == 10
    assert got.pop(("A", "B")) == (2, 4, pytest.approx(1))
    assert got.pop(("A", "C")) == got.pop(("B", "C")) == (1, 4, None)
    assert set(got.values()) == {(1, 0, None)}
    assert correlations(held.limit(0), prices).count() == 0
    assert correlations(held, quotes(spark, {})).count() == 10
