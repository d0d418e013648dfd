"""What portfolios are worth day by day, and how their symbols move together.

Prices are carried forward per symbol before they meet the holdings, and repeated
positions are summed first, so a join yields one row per portfolio, symbol and day.
Widely held symbols and very large portfolios are spread over sub-keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import normalise_symbol
from tallyframe.operators.ranges import with_previous
from tallyframe.operators.skew import salted_join
from tallyframe.plans.quotes import CURRENT_CTE, HELD_CTE, current, held_symbols
from tallyframe.sources.tables import read_table

#: Symbols whose returns are compared at a time with those of as many others.
BLOCK = 128


def _is_price(name: str) -> Column:
    """A finite number above zero; NaN counts as larger than infinity."""
    return (F.col(name) > 0) & (F.col(name) < float("inf"))


def shares_held(holdings: DataFrame) -> DataFrame:
    """Shares of each symbol in a portfolio from ``since`` until before ``until`` (null: still).

    Positions without a date are held from the start; shares that are no finite number don't count.
    """
    start = F.coalesce(F.to_date("added_at"), F.lit("0001-01-01").cast("date"))
    changes = (holdings.select("portfolio_id", normalise_symbol("symbol").alias("symbol"), start.alias("since"), "shares")
               .where((F.col("symbol") != "") & (F.abs("shares") < float("inf")))
               .groupBy("portfolio_id", "symbol", "since").agg(F.sum("shares").alias("shares")))
    by_day = Window.partitionBy("portfolio_id", "symbol").orderBy("since")
    return changes.select("portfolio_id", "symbol", "since", F.lead("since").over(by_day).alias("until"),
                          F.sum("shares").over(by_day).alias("shares"))


def latest_prices(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """The latest closing price of ``symbols`` on every trading day; null before the first one."""
    days = quotes.where("quote_date is not null").select("quote_date").distinct()
    first, end = (quotes.agg(day).scalar() for day in (F.min("quote_date"), F.date_add(F.max("quote_date"), 1)))
    closes = current(quotes).where(_is_price("close")).select("symbol", "quote_date", F.col("close").alias("price"))
    known = closes.union(symbols.select("symbol", first, F.lit(None).cast("double")))
    until = F.lead("quote_date").over(Window.partitionBy("symbol").orderBy("quote_date", F.col("price").asc_nulls_first()))
    spans = known.withColumn("until", F.coalesce(until, end)).where("quote_date < until")
    return spans.select("symbol", "price", F.explode(F.sequence("quote_date", F.date_sub("until", 1))).alias("quote_date")).join(
        days, "quote_date", "left_semi")


def values_by_day(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Worth of each portfolio on every trading day on which one of its symbols has a price.

    ``symbols`` counts the priced symbols, ``unpriced`` those held that have had no price yet.
    """
    held = shares_held(holdings)
    prices = latest_prices(quotes, held.select("symbol").distinct())
    owned = salted_join(held, prices, ["symbol"], ["portfolio_id"]).where(
        "since <= quote_date and (until is null or quote_date < until)")
    return owned.groupBy("portfolio_id", "quote_date").agg(
        F.sum(F.col("shares") * F.col("price")).alias("value"), F.count("price").alias("symbols"),
        F.count_if(F.col("price").isNull()).alias("unpriced")).where("symbols > 0")


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Return of each symbol since the trading day before, where it has a price on both."""
    days = with_previous(quotes.where("quote_date is not null").select("quote_date").distinct(), "quote_date", name="day_before")
    by_day = Window.partitionBy("symbol").orderBy("quote_date")
    priced = current(quotes).where(_is_price("adj_close")).select(
        "symbol", "quote_date", F.lag("quote_date").over(by_day).alias("day_before"),
        (F.col("adj_close") / F.lag("adj_close").over(by_day) - 1).alias("return"))
    return priced.join(days, ["quote_date", "day_before"], "left_semi").drop("day_before")


def held_together(holdings: DataFrame) -> DataFrame:
    """Pairs of different symbols and how many ``portfolios`` hold both."""
    held = held_symbols(holdings).select("portfolio_id", F.col("symbol").alias("symbol_a"))
    pairs = salted_join(held, held.withColumnRenamed("symbol_a", "symbol_b"), ["portfolio_id"], ["symbol_a"])
    return pairs.where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(F.count("*").alias("portfolios"))


def _correlated(pairs: pd.DataFrame, returns: pd.DataFrame) -> pd.DataFrame:
    """``pairs`` of one cell with their common days and the correlation of their returns there."""
    table = returns.pivot(index="symbol", columns="quote_date", values="return")
    pairs = pairs.sort_values("symbol_a", ignore_index=True)
    days, correlation = np.zeros(len(pairs), np.int64), np.full(len(pairs), np.nan)
    for symbol, rows in pairs.groupby("symbol_a").indices.items():
        if symbol not in table.index:
            continue
        others = table.reindex(pairs["symbol_b"].iloc[rows]).to_numpy()
        own = np.broadcast_to(table.loc[symbol].to_numpy(), others.shape)
        common = ~np.isnan(own) & ~np.isnan(others)
        days[rows] = n = common.sum(1)
        x, y = (np.where(common, side, 0) for side in (own, others))
        varied = np.logical_and(*(np.where(common, side, -np.inf).max(1, initial=-np.inf)
                                  > np.where(common, side, np.inf).min(1, initial=np.inf) for side in (own, others)))
        x, y = (np.where(common, side - side.sum(1, keepdims=True) / np.maximum(n, 1)[:, None], 0) for side in (x, y))
        spread = np.sqrt((x * x).sum(1) * (y * y).sum(1))
        correlation[rows] = np.where(varied, (x * y).sum(1) / np.where(varied, spread, 1), np.nan)
    return pairs[["symbol_a", "symbol_b", "portfolios"]].assign(
        days=days, correlation=pd.Series(correlation, dtype=object).where(~np.isnan(correlation), None))


def correlations(holdings: DataFrame, quotes: DataFrame, block: int = BLOCK) -> DataFrame:
    """How closely each two symbols that a portfolio holds together move, by their common ``days``.

    Symbols are cut into blocks of about ``block``; each task gets the returns of two
    blocks and the pairs between them. ``correlation`` is null without at least two
    common days or where one of the symbols did not vary on them.
    """
    pairs = held_together(holdings)
    symbols = held_symbols(holdings).select("symbol").distinct()
    blocks = symbols.agg(F.greatest(F.ceil(F.count("*") / block), F.lit(1))).scalar()

    def block_of(symbol: str) -> Column:
        return F.pmod(F.xxhash64(symbol), blocks)

    def cell(one: Column, other: Column) -> Column:
        return F.struct(F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))

    wanted = pairs.select("*", cell(block_of("symbol_a"), block_of("symbol_b")).alias("cell")).select("*", "cell.*").drop("cell")
    copies = daily_returns(quotes).join(symbols, "symbol", "left_semi").select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")).select(
        "symbol", "quote_date", "return", cell(block_of("symbol"), F.col("other")).alias("cell")).select("*", "cell.*").drop("cell")
    return wanted.groupBy("low", "high").cogroup(copies.groupBy("low", "high")).applyInPandas(
        _correlated, "symbol_a string, symbol_b string, portfolios long, days long, correlation double")


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------

def portfolio_values(spark: SparkSession, base: str) -> DataFrame:
    """What each portfolio was worth on every trading day."""
    return values_by_day(read_table(spark, base, "holdings"), read_table(spark, base, "daily_quotes"))


def holding_correlations(spark: SparkSession, base: str) -> DataFrame:
    """How closely the symbols that portfolios hold together move with each other."""
    return correlations(read_table(spark, base, "holdings", ["portfolio_id", "symbol"]), read_table(spark, base, "daily_quotes"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB)
# ---------------------------------------------------------------------------

VALUES_SQL = f"""
WITH {CURRENT_CTE},
days AS (SELECT DISTINCT quote_date AS day FROM daily_quotes WHERE quote_date IS NOT NULL),
positions AS (
  SELECT portfolio_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, CAST(added_at AS DATE) AS since, shares
  FROM holdings WHERE isfinite(shares)),
prices AS (SELECT symbol, quote_date, close FROM cur WHERE close > 0 AND isfinite(close)),
owned AS (
  SELECT portfolio_id, day, p.symbol, shares, close
  FROM positions p JOIN days ON since IS NULL OR since <= day
  ASOF LEFT JOIN prices ON prices.symbol = p.symbol AND prices.quote_date <= day
  WHERE p.symbol <> '')
SELECT portfolio_id, day AS quote_date, sum(shares * close) AS value,
       count(DISTINCT symbol) FILTER (close IS NOT NULL) AS symbols,
       count(DISTINCT symbol) FILTER (close IS NULL) AS unpriced
FROM owned GROUP BY 1, 2 HAVING count(close) > 0"""

HOLDING_CORRELATIONS_SQL = f"""
WITH {CURRENT_CTE}, {HELD_CTE},
days AS (
  SELECT quote_date, lag(quote_date) OVER (ORDER BY quote_date) AS day_before
  FROM (SELECT DISTINCT quote_date FROM daily_quotes WHERE quote_date IS NOT NULL)),
prices AS (SELECT symbol, quote_date, adj_close FROM cur WHERE adj_close > 0 AND isfinite(adj_close)),
returns AS (
  SELECT t.symbol, quote_date, t.adj_close / y.adj_close - 1 AS change
  FROM prices t JOIN days USING (quote_date) JOIN prices y ON y.symbol = t.symbol AND y.quote_date = day_before),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS portfolios
  FROM held a JOIN held b ON a.portfolio_id = b.portfolio_id AND a.symbol < b.symbol GROUP BY 1, 2),
common AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
         CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
  FROM returns a JOIN returns b ON a.quote_date = b.quote_date AND a.symbol < b.symbol GROUP BY 1, 2)
SELECT symbol_a, symbol_b, portfolios, coalesce(days, 0) AS days, correlation
FROM pairs LEFT JOIN common USING (symbol_a, symbol_b)"""
