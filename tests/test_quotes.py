"""Quotes: batching, batched fetch with failures, and current-quote rules.

Symbols and quotes are made up for the tests.
"""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tallyframe.operators.indexing import batch_numbers, dense_index
from tallyframe.plans.quotes import current, fetch_quotes, last_quotes
from tests.conftest import make_table

SYMBOLS = [f"S{i:02d}" for i in range(60)]
DAY = dt.date(2024, 1, 30)


def holdings(spark, symbols):
    rows = [{"portfolio_id": f"P{i % 3}", "symbol": s} for i, s in enumerate(symbols)]
    rows += [{"portfolio_id": "P0", "symbol": " s00 "}, {"portfolio_id": "P0", "symbol": None},
             {"portfolio_id": "P0", "symbol": "  "}]
    return make_table(spark, "holdings", rows)


def fetcher(symbol):
    if symbol == "S13":
        raise ConnectionError("provider refused")
    if symbol == "S42":
        return None
    return pd.DataFrame({"quote_date": [DAY], "close": [float(len(symbol))], "volume": [7]})


def test_fetch_keeps_failures_as_error_rows(spark):
    schema = spark.createDataFrame([], "symbol string, quote_date date, close double, volume bigint").schema
    out = fetch_quotes(holdings(spark, SYMBOLS), fetcher, schema).collect()
    quotes = [r for r in out if r.error is None]
    errors = [r for r in out if r.error is not None]
    assert len(quotes) == 58
    assert sorted((r.symbol, r.error.split(":")[0]) for r in errors) == [("S13", "ConnectionError"), ("S42", "nothing returned")]
    assert sorted({r.batch for r in out}) == [0, 1, 2]


def test_batches_are_dense_and_bounded(spark):
    df = spark.createDataFrame([(s,) for s in SYMBOLS[:53]], "symbol string")
    rows = batch_numbers(df, ["symbol"], 25, buckets=7).collect()
    sizes = pd.Series([r.batch for r in rows]).value_counts()
    assert sorted(sizes.index) == [0, 1, 2] and sizes.max() <= 25 and len(rows) == 53
    idx = sorted(r.idx for r in dense_index(df, ["symbol"], buckets=5).collect())
    assert idx == list(range(53))


def test_current_quote_takes_latest_fetch_then_largest_close(spark):
    base = {"symbol": "abc ", "quote_date": DAY, "open": 1.0, "volume": 1}
    rows = [dict(base, close=1.0, fetched_at=dt.datetime(2024, 1, 30, 18)),
            dict(base, close=2.0, fetched_at=dt.datetime(2024, 2, 5)),
            dict(base, close=None, fetched_at=dt.datetime(2024, 2, 5)),
            dict(base, close=1.5, fetched_at=dt.datetime(2024, 2, 5)),
            dict(base, close=1.5, fetched_at=dt.datetime(2024, 2, 5))]
    got = current(make_table(spark, "daily_quotes", rows)).collect()
    assert [(r.symbol, r.close, r.versions) for r in got] == [("ABC", 2.0, 4)]


def test_one_last_trading_date_for_all_symbols(spark):
    rows = [{"symbol": "A", "quote_date": dt.date(2024, 1, 30), "close": 1.0,
             "fetched_at": dt.datetime(2024, 1, 30)},
            {"symbol": "B", "quote_date": dt.date(2024, 1, 29), "close": 2.0,
             "fetched_at": dt.datetime(2024, 1, 29)},
            {"symbol": "A", "quote_date": dt.date(2024, 2, 1), "close": 3.0,
             "fetched_at": dt.datetime(2024, 2, 1)}]
    hold = make_table(spark, "holdings", [{"portfolio_id": "P", "symbol": "a"},
                                          {"portfolio_id": "P", "symbol": "A"},
                                          {"portfolio_id": "P", "symbol": "B"}])
    got = last_quotes(hold, make_table(spark, "daily_quotes", rows), "2024-01-31").collect()
    assert [(r.symbol, r.quote_date, r.close) for r in got] == [("A", dt.date(2024, 1, 30), 1.0)]
    empty = make_table(spark, "holdings", [])
    assert last_quotes(empty, make_table(spark, "daily_quotes", rows)).count() == 0


def test_replies_with_unlike_fields_stack_by_name(spark):
    from tallyframe.plans.quotes import failed_replies, stacked_replies

    # made-up answers of a quote service
    replies = spark.createDataFrame([
        ("A", 200, "Date,Close,Volume\n2024-01-02,1.5,10\n2024-01-02,2.5,10.5\n2024-02-30,1,1"),
        ("B", 200, "Volume,Stock Splits,Date\n7,null,2024-01-02\n,,2024-01-03"),
        ("C", 200, "<html>"), ("D", 404, "Date,Close\n2024-01-02,1"), ("E", None, None), ("F", 200, "Date,Close")],
        "symbol string, status int, body string")
    rows = {(r.symbol, r.quote_date.day): (r.close, r.volume, r.stock_splits) for r in stacked_replies(replies).collect()}
    assert rows == {("A", 2): (2.5, None, None), ("B", 2): (None, 7, None), ("B", 3): (None, None, None)}
    assert sorted(r.symbol for r in failed_replies(replies).collect()) == ["C", "D", "E"]
