"""Activity ranges: where daily files, order updates and quotes run
continuously and where they stop.

All of them are the gaps-and-islands operator over a key: the data feed of
a staged file, the bill-to member of an order, the ticker of a quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import as_date, feed_of
from tallyframe.functions.text import normalise_symbol
from tallyframe.operators.ranges import date_ranges, label_ranges, with_days
from tallyframe.plans.ingest import DEFAULT_AS_OF, LISTED_FILES_CTE, LOOKBACK_DAYS, list_files
from tallyframe.sources.tables import read_table

QUOTE_GAP_DAYS = 4


def feed_dates(spark: SparkSession, base: str) -> DataFrame:
    """``(feed, file_date)`` of every listed file with a readable date."""
    staged = read_table(spark, base, "staged_files", ["path", "file_name"])
    return (list_files(staged).where(F.col("file_date").isNotNull())
            .select(feed_of("file_name").alias("feed"), "file_date"))


def file_date_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive-day ranges of each feed's file dates."""
    ranges = date_ranges(feed_dates(spark, base), "file_date", "feed")
    return with_days(ranges).select("feed", "range_start", "range_end", "days")


def file_date_ranges_closed(spark: SparkSession, base: str) -> DataFrame:
    """The ranges of ``file_date_ranges`` without each feed's latest one."""
    ranges = date_ranges(feed_dates(spark, base), "file_date", "feed", closed_only=True)
    return with_days(ranges).select("feed", "range_start", "range_end", "days")


def range_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct feed date labelled with the start of its range."""
    return label_ranges(feed_dates(spark, base), "file_date", "feed")


def missing_file_dates(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       days: int = LOOKBACK_DAYS) -> DataFrame:
    """Days of the lookback window on which an active feed has no file."""
    start, end = F.date_sub(as_date(as_of), days), as_date(as_of)
    dates = feed_dates(spark, base).where(F.col("file_date").between(start, end))
    active = dates.select("feed").distinct()
    calendar = active.select("feed", F.explode(F.sequence(start, end)).alias("missing_date"))
    present = dates.select("feed", F.col("file_date").alias("missing_date")).distinct()
    return calendar.join(present, ["feed", "missing_date"], "left_anti")


def order_activity_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive days on which a bill-to member's orders changed."""
    images = read_table(spark, base, "order_images", ["bt_id", "commit_ts"])
    days = images.where(F.col("bt_id").isNotNull()).select(
        "bt_id", F.to_date("commit_ts").alias("day"))
    ranges = date_ranges(days, "day", "bt_id")
    return with_days(ranges).select("bt_id", "range_start", "range_end", "days")


def quote_date_ranges(spark: SparkSession, base: str,
                      max_gap_days: int = QUOTE_GAP_DAYS) -> DataFrame:
    """Runs of a symbol's trading days, bridging weekends and single holidays."""
    quotes = read_table(spark, base, "daily_quotes", ["symbol", "quote_date"])
    dated = quotes.select(normalise_symbol("symbol").alias("symbol"), "quote_date")
    return date_ranges(dated, "quote_date", "symbol", max_gap_days, count="quotes").select(
        "symbol", "range_start", "range_end", "quotes")


# ---------------------------------------------------------------------------
# Check SQL (DuckDB)
# ---------------------------------------------------------------------------

FEED_DATES_CTE = f"""{LISTED_FILES_CTE},
feed_dates AS (
  SELECT DISTINCT regexp_replace(regexp_extract(file_name, '^(.*?)[0-9]{{8}}', 1), '_$', '') AS feed,
         file_date
  FROM listed WHERE file_date IS NOT NULL
),
flagged AS (
  SELECT feed, file_date,
         CASE WHEN lag(file_date) OVER (PARTITION BY feed ORDER BY file_date) = file_date - 1
              THEN 0 ELSE 1 END AS is_start
  FROM feed_dates
),
labelled AS (
  SELECT feed, file_date,
         sum(is_start) OVER (PARTITION BY feed ORDER BY file_date) AS grp
  FROM flagged
),
ranges AS (
  SELECT feed, min(file_date) AS range_start, max(file_date) AS range_end
  FROM labelled GROUP BY feed, grp
)"""

FILE_DATE_RANGES_SQL = f"""WITH {FEED_DATES_CTE}
SELECT feed, range_start, range_end, CAST(range_end - range_start + 1 AS INTEGER) AS days
FROM ranges"""

FILE_DATE_RANGES_CLOSED_SQL = f"""WITH {FEED_DATES_CTE}
SELECT feed, range_start, range_end, CAST(range_end - range_start + 1 AS INTEGER) AS days
FROM ranges r
WHERE range_start < (SELECT max(range_start) FROM ranges x WHERE x.feed = r.feed)"""

RANGE_LABELS_SQL = f"""WITH {FEED_DATES_CTE}
SELECT l.feed, l.file_date, min(l.file_date) OVER (PARTITION BY l.feed, l.grp) AS range_start
FROM labelled l"""

MISSING_FILE_DATES_SQL = f"""WITH {FEED_DATES_CTE},
window_dates AS (SELECT * FROM feed_dates
                 WHERE file_date BETWEEN DATE '2024-01-15' AND DATE '2024-03-15'),
calendar AS (
  SELECT feed, CAST(d AS DATE) AS missing_date
  FROM (SELECT DISTINCT feed FROM window_dates),
       LATERAL unnest(generate_series(DATE '2024-01-15', DATE '2024-03-15', INTERVAL 1 DAY)) AS t(d))
SELECT c.feed, c.missing_date FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM window_dates w
                  WHERE w.feed = c.feed AND w.file_date = c.missing_date)"""

ORDER_ACTIVITY_RANGES_SQL = """
WITH d AS (SELECT DISTINCT bt_id, CAST(commit_ts AS DATE) AS day FROM order_images
           WHERE bt_id IS NOT NULL),
f AS (SELECT bt_id, day, CASE WHEN lag(day) OVER (PARTITION BY bt_id ORDER BY day) = day - 1
                         THEN 0 ELSE 1 END AS is_start FROM d),
g AS (SELECT bt_id, day, sum(is_start) OVER (PARTITION BY bt_id ORDER BY day) AS grp FROM f)
SELECT bt_id, min(day) AS range_start, max(day) AS range_end,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS days
FROM g GROUP BY bt_id, grp"""

QUOTE_DATE_RANGES_SQL = """
WITH d AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, quote_date
           FROM daily_quotes WHERE quote_date IS NOT NULL),
f AS (SELECT symbol, quote_date,
             CASE WHEN quote_date - lag(quote_date) OVER (PARTITION BY symbol ORDER BY quote_date) <= 4
                  THEN 0 ELSE 1 END AS is_start FROM d),
g AS (SELECT symbol, quote_date,
             sum(is_start) OVER (PARTITION BY symbol ORDER BY quote_date) AS grp FROM f)
SELECT symbol, min(quote_date) AS range_start, max(quote_date) AS range_end, count(*) AS quotes
FROM g GROUP BY symbol, grp"""
