"""Portfolio quotes: the current quote of every held symbol.

Quotes arrive repeated and corrected, so the current quote of a symbol and
day is the row fetched last (largest close on a tie).  One last trading
date serves the whole portfolio: the latest quote date on or before the
as-of date across all quotes.  It is computed as a scalar subquery inside
the plan, not collected to the driver.  Symbols are cleaned (white space,
case), de-duplicated before any fetch, and held symbols without a quote are
reported rather than dropped.

Scale: a few symbols are held by every portfolio, so the holdings side of
the symbol join is skewed.  The quote side holds one row per symbol and day,
so the join is salted: holdings spread over sub-keys by portfolio, quote
rows are copied once per sub-key (a fixed factor).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import as_date
from tallyframe.functions.text import normalise_symbol, whole_number
from tallyframe.operators.fetch import fetch_by_key
from tallyframe.operators.indexing import batch_numbers
from tallyframe.operators.skew import salted_join
from tallyframe.sources.tables import read_table

DEFAULT_AS_OF = "2024-01-31"
PANEL_START, PANEL_END = "2024-01-02", "2024-01-31"
BATCH_SIZE = 25
# Sub-keys per symbol when joining holdings to quotes: a few symbols are held
# by every portfolio.
HOT_SYMBOL_SALTS = 16
QUOTE_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]


def held_symbols(holdings: DataFrame) -> DataFrame:
    """Distinct ``(portfolio_id, symbol)`` with the number of positions."""
    clean = holdings.select("portfolio_id", normalise_symbol("symbol").alias("symbol"))
    return (clean.where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .groupBy("portfolio_id", "symbol").agg(F.count(F.lit(1)).alias("positions")))


def current(quotes: DataFrame) -> DataFrame:
    """One current quote per normalised symbol and day, with ``versions``."""
    distinct = quotes.groupBy(*quotes.columns).agg(F.count(F.lit(1)).alias("_copies"))
    latest = F.max(F.struct("fetched_at", "close", "open", "high", "low", "adj_close", "volume",
                            "symbol"))
    per_day = (distinct.groupBy(normalise_symbol("symbol").alias("symbol"), "quote_date")
               .agg(latest.alias("q"), F.count(F.lit(1)).alias("versions")))
    return per_day.select("symbol", "quote_date", *[F.col(f"q.{c}").alias(c) for c in QUOTE_VALUES],
                          F.col("q.fetched_at").alias("fetched_at"), "versions")


def last_trading_day(quotes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exactly one row: the latest quote date on or before ``as_of``."""
    return (quotes.where(F.col("quote_date") <= as_date(as_of))
            .agg(F.max("quote_date").alias("last_trading_date")))


def last_trading_value(quotes: DataFrame, as_of=DEFAULT_AS_OF) -> Column:
    """The last trading date as a scalar subquery column."""
    return last_trading_day(quotes, as_of).scalar()


def last_quotes(holdings: DataFrame, quotes: DataFrame, as_of=DEFAULT_AS_OF,
                salts: int = HOT_SYMBOL_SALTS) -> DataFrame:
    """Each portfolio's symbols with their current quote on the last trading date."""
    day = last_trading_value(quotes, as_of)
    on_day = current(quotes.where(F.col("quote_date") == day))
    held = held_symbols(holdings).select("portfolio_id", "symbol")
    return salted_join(held, on_day, ["symbol"], ["portfolio_id"], salts).select(
        "portfolio_id", "symbol", "quote_date", *QUOTE_VALUES)


def quote_gaps(holdings: DataFrame, quotes: DataFrame, as_of=DEFAULT_AS_OF,
               salts: int = HOT_SYMBOL_SALTS) -> DataFrame:
    """Held symbols with no quote on the last trading date, with their latest
    quote date on or before ``as_of``."""
    day = last_trading_value(quotes, as_of)
    named = quotes.select(normalise_symbol("symbol").alias("symbol"), "quote_date")
    quoted = named.where(F.col("quote_date") == day).select("symbol").distinct()
    latest = (named.where(F.col("quote_date") <= as_date(as_of)).groupBy("symbol")
              .agg(F.max("quote_date").alias("last_quote_date")))
    held = held_symbols(holdings).select("portfolio_id", "symbol")
    missing = salted_join(held, quoted, ["symbol"], ["portfolio_id"], salts, "left_anti")
    return salted_join(missing, latest, ["symbol"], ["portfolio_id"], salts, "left").select(
        "portfolio_id", "symbol", "last_quote_date")


def quote_panel(holdings: DataFrame, quotes: DataFrame, start=PANEL_START,
                end=PANEL_END, salts: int = HOT_SYMBOL_SALTS) -> DataFrame:
    """Current daily quotes of every held symbol between ``start`` and ``end``."""
    window = current(quotes.where(F.col("quote_date").between(as_date(start), as_date(end))))
    held = held_symbols(holdings).select("portfolio_id", "symbol")
    return salted_join(held, window, ["symbol"], ["portfolio_id"], salts).select(
        "portfolio_id", "symbol", "quote_date", *QUOTE_VALUES)


def fetch_batches(holdings: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Distinct symbols of all portfolios cut into batches of at most ``size``."""
    symbols = held_symbols(holdings).select("symbol").distinct()
    return batch_numbers(symbols, ["symbol"], size)


def fetch_quotes(holdings: DataFrame, fetcher, schema, size: int = BATCH_SIZE) -> DataFrame:
    """Quotes from an outside provider for every distinct held symbol.

    ``fetcher(symbol)`` returns a pandas frame with the columns of ``schema``
    (or nothing); a raising symbol becomes an error row.
    """
    symbols = held_symbols(holdings).select("symbol")
    return fetch_by_key(symbols, "symbol", fetcher, schema, size)


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------

def _quotes(spark, base):
    return read_table(spark, base, "daily_quotes")


def _holdings(spark, base):
    return read_table(spark, base, "holdings", ["portfolio_id", "symbol"])


def current_quotes(spark: SparkSession, base: str) -> DataFrame:
    """One current quote per symbol and day, with the number of versions."""
    return current(_quotes(spark, base))


def last_trading_date(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The latest quote date on or before ``as_of``, as one row."""
    return last_trading_day(read_table(spark, base, "daily_quotes", ["quote_date"]), as_of)


def portfolio_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cleaned symbols per portfolio with their positions."""
    return held_symbols(_holdings(spark, base))


def portfolio_quotes(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every held symbol's current quote on the last trading date."""
    return last_quotes(_holdings(spark, base), _quotes(spark, base), as_of)


def portfolio_quote_gaps(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Held symbols without a quote on the last trading date."""
    return quote_gaps(_holdings(spark, base), _quotes(spark, base), as_of)


def portfolio_quote_panel(spark: SparkSession, base: str, start=PANEL_START,
                          end=PANEL_END) -> DataFrame:
    """Current daily quotes of held symbols between two dates."""
    return quote_panel(_holdings(spark, base), _quotes(spark, base), start, end)


def quote_fetch_batches(spark: SparkSession, base: str, size: int = BATCH_SIZE) -> DataFrame:
    """Distinct held symbols cut into fetch batches of at most ``size``."""
    return fetch_batches(_holdings(spark, base), size)


def year_returns(holdings: DataFrame, quotes: DataFrame, salts: int = HOT_SYMBOL_SALTS) -> DataFrame:
    """First and last adjusted close of every held symbol in each year, and the return between them.

    Years cut short by the data are not scaled up."""
    price = F.struct("quote_date", "adj_close")
    yearly = (current(quotes).where((F.col("adj_close") > 0) & (F.col("adj_close") < float("inf")))
              .groupBy("symbol", F.year("quote_date").alias("year"))
              .agg(F.min(price).alias("first"), F.max(price).alias("last")))
    held = held_symbols(holdings).select("portfolio_id", "symbol")
    return salted_join(held, yearly, ["symbol"], ["portfolio_id"], salts).select(
        "portfolio_id", "symbol", "year",
        F.col("first.quote_date").alias("first_date"), F.col("last.quote_date").alias("last_date"),
        F.col("first.adj_close").alias("first_close"), F.col("last.adj_close").alias("last_close"),
        (F.col("last.adj_close") / F.col("first.adj_close") - 1).alias("year_return"))


def portfolio_year_returns(spark: SparkSession, base: str) -> DataFrame:
    """The yearly price return of every symbol each portfolio holds."""
    return year_returns(_holdings(spark, base), _quotes(spark, base))


# Quote column: the field of a provider's reply that holds it.
REPLY_FIELDS = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "adj_close": "Adj Close",
                "volume": "Volume", "dividends": "Dividends", "stock_splits": "Stock Splits"}


def _is_good() -> Column:
    """Whether a reply, with its ``lines``, is a table of quotes."""
    names = F.split(F.element_at("lines", 1), ",")
    return F.coalesce((F.col("status") == 200) & F.array_contains(names, "Date"), F.lit(False))


def _with_lines(replies: DataFrame) -> DataFrame:
    return replies.withColumn("lines", F.split("body", "\r?\n"))


def stacked_replies(replies: DataFrame) -> DataFrame:
    """One row per symbol and day of a provider's CSV replies, whichever fields each has.

    Fields are found by name; missing ones and texts that are no numbers are null.
    The last line counts when a reply repeats a day."""
    days = (_with_lines(replies).where(_is_good())
            .select("symbol", F.split(F.element_at("lines", 1), ",").alias("names"), F.posexplode("lines").alias("line_no", "line"))
            .where("line_no > 0").withColumn("parts", F.split("line", ",")))

    def field(name: str) -> Column:
        return F.get("parts", (F.array_position("names", name) - 1).cast("int"))

    def number(name: str) -> Column:
        text = F.when(field(name).rlike(r"^\s*[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?\s*$"), field(name))
        return whole_number(text, "bigint") if name == "Volume" else text.try_cast("double")

    date = F.when(field("Date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), field("Date").try_cast("date"))
    values = F.struct("line_no", *[number(name).alias(column) for column, name in REPLY_FIELDS.items()])
    return (days.select("symbol", date.alias("quote_date"), values.alias("day")).where("quote_date is not null")
            .groupBy("symbol", "quote_date").agg(F.max("day").alias("day"))
            .select("symbol", "quote_date", *[f"day.{column}" for column in REPLY_FIELDS]))


def failed_replies(replies: DataFrame) -> DataFrame:
    """Symbol and status of every reply that is no table of quotes, for the next attempt."""
    return _with_lines(replies).where(~_is_good()).select("symbol", "status")


def quote_history(spark: SparkSession, base: str) -> DataFrame:
    """All answers of the outside quote service as one table, although their columns differ."""
    return stacked_replies(read_table(spark, base, "quote_replies"))


def failed_quote_replies(spark: SparkSession, base: str) -> DataFrame:
    """Symbols whose answer from the outside quote service failed, with its status."""
    return failed_replies(read_table(spark, base, "quote_replies"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB)
# ---------------------------------------------------------------------------

_NORM = "upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

CURRENT_CTE = f"""
dq AS (SELECT DISTINCT * FROM daily_quotes),
ranked AS (
  SELECT {_NORM.format('symbol')} AS nsym, *,
         row_number() OVER (PARTITION BY {_NORM.format('symbol')}, quote_date
                            ORDER BY fetched_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                                     high DESC NULLS LAST, low DESC NULLS LAST,
                                     adj_close DESC NULLS LAST, volume DESC NULLS LAST,
                                     symbol DESC) AS rn,
         count(*) OVER (PARTITION BY {_NORM.format('symbol')}, quote_date) AS versions
  FROM dq),
cur AS (SELECT nsym AS symbol, quote_date, open, high, low, close, adj_close, volume, fetched_at,
               versions FROM ranked WHERE rn = 1)"""

HELD_CTE = f"""
held AS (
  SELECT portfolio_id, {_NORM.format('symbol')} AS symbol, count(*) AS positions
  FROM holdings WHERE symbol IS NOT NULL AND {_NORM.format('symbol')} <> ''
  GROUP BY 1, 2)"""

LAST_DAY_SUBQUERY = "(SELECT max(quote_date) FROM daily_quotes WHERE quote_date <= DATE '2024-01-31')"

CURRENT_QUOTES_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"

LAST_TRADING_DATE_SQL = f"SELECT {LAST_DAY_SUBQUERY} AS last_trading_date"

PORTFOLIO_SYMBOLS_SQL = f"WITH {HELD_CTE} SELECT * FROM held"

PORTFOLIO_QUOTES_SQL = f"""WITH {CURRENT_CTE}, {HELD_CTE}
SELECT h.portfolio_id, h.symbol, c.quote_date, c.open, c.high, c.low, c.close, c.adj_close,
       c.volume
FROM held h JOIN cur c ON c.symbol = h.symbol WHERE c.quote_date = {LAST_DAY_SUBQUERY}"""

PORTFOLIO_QUOTE_PANEL_SQL = f"""WITH {CURRENT_CTE}, {HELD_CTE}
SELECT h.portfolio_id, h.symbol, c.quote_date, c.open, c.high, c.low, c.close, c.adj_close,
       c.volume
FROM held h JOIN cur c ON c.symbol = h.symbol
WHERE c.quote_date BETWEEN DATE '2024-01-02' AND DATE '2024-01-31'"""

PORTFOLIO_QUOTE_GAPS_SQL = f"""WITH {HELD_CTE},
named AS (SELECT {_NORM.format('symbol')} AS symbol, quote_date FROM daily_quotes)
SELECT h.portfolio_id, h.symbol,
       (SELECT max(quote_date) FROM named n WHERE n.symbol = h.symbol
        AND n.quote_date <= DATE '2024-01-31') AS last_quote_date
FROM held h
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.symbol = h.symbol
                  AND n.quote_date = {LAST_DAY_SUBQUERY})"""

PORTFOLIO_YEAR_RETURNS_SQL = f"""WITH {CURRENT_CTE}, {HELD_CTE},
yearly AS (
  SELECT symbol, year(quote_date) AS year, min(quote_date) AS first_date, max(quote_date) AS last_date,
         arg_min(adj_close, quote_date) AS first_close, arg_max(adj_close, quote_date) AS last_close
  FROM cur WHERE adj_close > 0 AND isfinite(adj_close) GROUP BY 1, 2)
SELECT portfolio_id, symbol, year, first_date, last_date, first_close, last_close,
       last_close / first_close - 1 AS year_return
FROM held JOIN yearly USING (symbol)"""


def _reply_field(name: str, kind: str = "DOUBLE") -> str:
    return f"try_cast(string_split(line, ',')[list_position(names, '{name}')] AS {kind})"


QUOTE_HISTORY_SQL = f"""
WITH replies AS (
  SELECT symbol, string_split(body, chr(10)) AS lines, string_split(string_split(body, chr(10))[1], ',') AS names
  FROM quote_replies WHERE status = 200),
days AS (
  SELECT symbol, names, unnest(lines[2:]) AS line, unnest(range(1, len(lines))) AS line_no
  FROM replies WHERE list_contains(names, 'Date')),
dated AS (SELECT *, {_reply_field('Date', 'DATE')} AS quote_date FROM days)
SELECT symbol, quote_date, {_reply_field('Open')} AS open, {_reply_field('High')} AS high,
       {_reply_field('Low')} AS low, {_reply_field('Close')} AS close,
       {_reply_field('Adj Close')} AS adj_close, {_reply_field('Volume', 'BIGINT')} AS volume,
       {_reply_field('Dividends')} AS dividends, {_reply_field('Stock Splits')} AS stock_splits
FROM dated WHERE quote_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY line_no DESC) = 1"""
