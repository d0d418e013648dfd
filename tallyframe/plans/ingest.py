"""Incremental ingestion of staged files against a ledger.

A run lists the staging folder, keeps files whose name date lies in the
lookback window (there is no upper bound, so future-dated files are taken),
and lands every file of a stem the ledger has not completed.  A stem is done
only when each of its files last succeeded, so failures are retried.  The
ledger is appended only after landing, so a stopped run is simply run again.

Everything is a join or an aggregation on file name or stem; file bytes are
read only for the files that land.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tallyframe.functions.dates import (as_timestamp, cutoff, filename_date,
                                        month_name, month_text, period_status,
                                        year_text)
from tallyframe.functions.dates import month_spine as month_sequence
from tallyframe.functions.text import stem
from tallyframe.operators.fetch import fetch_by_key
from tallyframe.sources.files import with_content
from tallyframe.sources.sinks import path_exists, write_once
from tallyframe.sources.tables import read_table

DEFAULT_AS_OF = "2024-03-15"
LOOKBACK_DAYS = 60
PROCESS = "datapull"
PHASE = "RETRIEVE_TO_LOCAL"
DEFAULT_RUN_ID = "datapull-20240315"
# Grammar of a staged file name: market, dataset, eight-digit date, then the
# extension after the first dot.
NAME_PATTERN = r"^([^_.]+)_(.*?)_?([0-9]{8})[^.]*(?:\.(.*))?$"


# ---------------------------------------------------------------------------
# Transformations
# ---------------------------------------------------------------------------

def list_files(staged: DataFrame) -> DataFrame:
    """Files a ``*.*`` listing returns: the name has a dot and does not start
    with one.  Adds ``stem`` and ``file_date``."""
    name = F.col("file_name")
    return (staged.where((F.instr(name, ".") > 0) & ~name.startswith("."))
            .withColumn("stem", stem(name))
            .withColumn("file_date", filename_date(name)))


def in_lookback(listed: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Listed files dated on or after the cutoff."""
    return listed.where(F.col("file_date") >= cutoff(as_of, days))


def last_outcomes(ledger: DataFrame, by=("process", "file_name")) -> DataFrame:
    """Latest SUCCESS or ERROR per file, ERROR winning ties on ``event_ts``."""
    finished = ledger.where(F.col("status").isin("SUCCESS", "ERROR"))
    latest = F.max(F.struct(F.col("event_ts"), (F.col("status") == "ERROR").alias("is_error")))
    return (finished.groupBy(*by).agg(latest.alias("_last"))
            .select(*by, F.when(F.col("_last.is_error"), F.lit("ERROR"))
                    .otherwise(F.lit("SUCCESS")).alias("last_status"),
                    F.col("_last.event_ts").alias("last_event_ts")))


def done_stems(ledger: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS,
               process: str = PROCESS) -> DataFrame:
    """Stems whose every file recorded since the cutoff last succeeded."""
    recent = ledger.where((F.col("process") == process)
                          & (F.col("source_file_date") >= cutoff(as_of, days)))
    per_file = last_outcomes(recent, by=("file_name",))
    return (per_file.groupBy(stem("file_name").alias("stem"))
            .agg(F.bool_and(F.col("last_status") == "SUCCESS").alias("_done"),
                 F.count(F.lit(1)).alias("files"),
                 F.max("last_event_ts").alias("last_event_ts"))
            .where("_done").drop("_done"))


def classify_files(listed: DataFrame, done: DataFrame, as_of=DEFAULT_AS_OF,
                   days: int = LOOKBACK_DAYS) -> DataFrame:
    """Outcome per listed file: ``error`` (no readable date), ``known`` (stem
    done) or ``landed``; files dated before the cutoff are dropped."""
    recent = listed.where(F.col("file_date").isNull() | (F.col("file_date") >= cutoff(as_of, days)))
    flagged = recent.join(done.select("stem", F.lit(True).alias("_done")), "stem", "left")
    outcome = (F.when(F.col("file_date").isNull(), F.lit("error"))
               .when(F.col("_done"), F.lit("known"))
               .otherwise(F.lit("landed")))
    return flagged.withColumn("outcome", outcome).drop("_done")


def name_fields(file_name: str = "file_name", pattern: str = NAME_PATTERN) -> list:
    """Market, file date, dataset, source format and target table of a name."""
    name = F.col(file_name)
    market = F.regexp_extract(name, pattern, 1)
    dataset = F.regexp_extract(name, pattern, 2)
    return [
        F.nullif(market, F.lit("")).alias("market_desc"),
        filename_date(name).alias("source_file_date"),
        F.nullif(dataset, F.lit("")).alias("dataset_id"),
        F.nullif(F.regexp_extract(name, pattern, 4), F.lit("")).alias("source"),
        F.nullif(F.lower(F.concat_ws("_", F.nullif(market, F.lit("")),
                                     F.nullif(dataset, F.lit("")))), F.lit("")).alias("tablename"),
    ]


def ledger_events(classified: DataFrame, run_id: str = DEFAULT_RUN_ID,
                  run_ts=None, process: str | Column = PROCESS, phase: str = PHASE) -> DataFrame:
    """Ledger rows for one run: STARTED and SUCCESS per landed file, ERROR per
    file without a date in its name, whose bytes could not be read or that is gone.
    ``job_id`` hashes run and path."""
    clock = as_timestamp(run_ts) if run_ts is not None else F.current_timestamp()
    started = F.struct(F.lit("INFO").alias("level"), F.lit("STARTED").alias("status"),
                       F.lit(None).cast("string").alias("message"), F.lit(0).alias("step"))
    success = F.struct(F.lit("INFO").alias("level"), F.lit("SUCCESS").alias("status"),
                       F.lit(None).cast("string").alias("message"), F.lit(1).alias("step"))
    reason = (F.when(F.col("outcome") == "unreadable", "cannot read file ").when(F.col("outcome") == "gone", "no longer staged: ")
              .otherwise("no valid yyyyMMdd date in file name "))
    failed = F.struct(F.lit("ERROR").alias("level"), F.lit("ERROR").alias("status"),
                      F.concat(reason, F.col("file_name")).alias("message"), F.lit(0).alias("step"))
    events = F.when(F.col("outcome") == "landed", F.array(started, success)).otherwise(F.array(failed))
    dataset = F.regexp_extract(F.col("file_name"), NAME_PATTERN, 2)
    return (classified.where(F.col("outcome").isin("landed", "error", "unreadable", "gone"))
            .select("path", "file_name", "file_date", F.explode(events).alias("e"), (F.lit(process)).alias("process"))
            .select(F.lit(run_id).alias("run_id"),
                    F.xxhash64(F.lit(run_id), F.coalesce("path", "file_name")).alias("job_id"),
                    "process",
                    F.nullif(dataset, F.lit("")).alias("dataset_id"),
                    "file_name",
                    F.col("file_date").alias("source_file_date"),
                    F.col("e.level").alias("level"), F.lit(phase).alias("phase"),
                    F.col("e.status").alias("status"), F.col("e.message").alias("message"),
                    (clock + F.make_interval(secs=F.col("e.step"))).cast("timestamp").alias("event_ts")))


def landing_rows(classified: DataFrame) -> DataFrame:
    """Landed files with their date partition and unchanged bytes.

    A listing without bytes (paths only, as from storage) has them read here,
    for the landed files only.
    """
    return (with_content(classified.where(F.col("outcome") == "landed"))
            .select("path", "file_name", "stem", F.col("file_date").alias("source_file_date"),
                    year_text("file_date").alias("year"), month_text("file_date").alias("month"),
                    "length", "content"))


def run_summary(ledger: DataFrame) -> DataFrame:
    """Per run: files succeeded and failed, first and last event, elapsed seconds."""
    per_file = (ledger.groupBy("run_id", "process", "file_name")
                .agg(F.bool_or(F.col("status") == "SUCCESS").alias("ok"),
                     F.bool_or(F.col("status") == "ERROR").alias("bad"),
                     F.min("event_ts").alias("first"), F.max("event_ts").alias("last")))
    return (per_file.groupBy("run_id", "process")
            .agg(F.count(F.when(F.col("ok"), 1)).alias("files_succeeded"),
                 F.count(F.when(F.col("bad") & ~F.col("ok"), 1)).alias("files_failed"),
                 F.min("first").alias("started_at"), F.max("last").alias("ended_at"))
            .withColumn("elapsed_seconds",
                        F.floor(F.unix_micros("ended_at") / 1_000_000
                                - F.unix_micros("started_at") / 1_000_000).cast("bigint")))


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------

def _staged(spark: SparkSession, base: str, with_content: bool = False) -> DataFrame:
    cols = ["path", "file_name", "length", "modified_at"] + (["content"] if with_content else [])
    return read_table(spark, base, "staged_files", cols)


def file_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Files the staging listing returns, with their stem."""
    return list_files(_staged(spark, base)).select("path", "file_name", "length", "modified_at", "stem")


def filename_dates(spark: SparkSession, base: str) -> DataFrame:
    """The date written in every staged file name."""
    return _staged(spark, base).select("path", "file_name",
                                       filename_date("file_name").alias("file_date"))


def filename_fields(spark: SparkSession, base: str, pattern: str = NAME_PATTERN) -> DataFrame:
    """Staged file names split into market, date, dataset, source format and table."""
    return _staged(spark, base).select("path", "file_name", *name_fields("file_name", pattern))


def lookback_files(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                   days: int = LOOKBACK_DAYS) -> DataFrame:
    """Listed files dated on or after the cutoff."""
    return in_lookback(list_files(_staged(spark, base)), as_of, days).select(
        "path", "file_name", "stem", "file_date")


def _ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ingest_ledger")


def processed_stems(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stems the ledger says are complete within the lookback window."""
    return done_stems(_ledger(spark, base), as_of, days)


def new_stems(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
              days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stems of recent files the ledger has not completed."""
    recent = in_lookback(list_files(_staged(spark, base)), as_of, days)
    fresh = recent.join(done_stems(_ledger(spark, base), as_of, days).select("stem"), "stem", "left_anti")
    return fresh.groupBy("stem").agg(F.count(F.lit(1)).alias("files"),
                                     F.min("file_date").alias("first_file_date"),
                                     F.max("file_date").alias("last_file_date"))


def stems_to_retry(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                   days: int = LOOKBACK_DAYS, process: str = PROCESS) -> DataFrame:
    """Stems recorded since the cutoff with a file whose last outcome is an
    error: the next run lands them again."""
    ledger = _ledger(spark, base)
    recent = ledger.where((F.col("process") == process)
                          & (F.col("source_file_date") >= cutoff(as_of, days)))
    per_file = last_outcomes(recent, by=("file_name",))
    failed = per_file.where(F.col("last_status") == "ERROR")
    return failed.groupBy(stem("file_name").alias("stem")).agg(
        F.count(F.lit(1)).alias("failed_files"), F.max("last_event_ts").alias("last_error_ts"))


def pending_file_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                         days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row saying whether a run has anything to land."""
    stems = new_stems(spark, base, as_of, days)
    return (stems.agg(F.count(F.lit(1)).alias("new_stems"),
                      F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("new_files"))
            .withColumn("nothing_to_do", F.col("new_files") == 0))


def _classified(spark, base, as_of, days, with_content=False):
    listed = list_files(_staged(spark, base, with_content))
    return classify_files(listed, done_stems(_ledger(spark, base), as_of, days), as_of, days)


def incremental_ingest(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       days: int = LOOKBACK_DAYS) -> DataFrame:
    """The outcome of every recent or unreadable listed file."""
    return _classified(spark, base, as_of, days).select(
        "path", "file_name", "stem", F.col("file_date").alias("source_file_date"), "outcome")


def landed_files(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                 days: int = LOOKBACK_DAYS) -> DataFrame:
    """The landing table rows of one run."""
    return landing_rows(_classified(spark, base, as_of, days, with_content=True))


def ingest_ledger_events(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                         days: int = LOOKBACK_DAYS, run_id: str = DEFAULT_RUN_ID,
                         run_ts=None) -> DataFrame:
    """Ledger events one run appends."""
    clock = run_ts if run_ts is not None else dt.datetime.fromisoformat(str(as_of))
    return ledger_events(_classified(spark, base, as_of, days), run_id, clock)


def ingest_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run, files succeeded and failed and elapsed time."""
    return run_summary(_ledger(spark, base))


def month_spine_of_runs(ledger: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """For each recorded run, the months its lookback window touches, newest first."""
    runs = (ledger.groupBy("run_id", "process")
            .agg(F.to_date(F.min("event_ts")).alias("as_of")))
    months = runs.select("run_id", "process",
                         F.posexplode(month_sequence("as_of", days)).alias("seq", "first_day"))
    return months.select("run_id", "process",
                         F.year("first_day").alias("year"), F.month("first_day").alias("month"),
                         month_name("first_day").alias("month_name"), "first_day",
                         F.last_day("first_day").alias("last_day"), F.col("seq").cast("int"))


def month_spine(spark: SparkSession, base: str, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The months each recorded run had to cover, newest first."""
    return month_spine_of_runs(_ledger(spark, base), days)


def period_check(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Year and month of every dated listed file, labelled valid or future."""
    dated = list_files(_staged(spark, base)).where(F.col("file_date").isNotNull())
    per_month = dated.groupBy(F.year("file_date").alias("year"),
                              F.month("file_date").alias("month")).agg(
        F.count(F.lit(1)).alias("files"))
    return per_month.withColumn("status", period_status("year", "month", as_of))


def file_last_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Latest outcome and number of attempts of every file in the ledger."""
    ledger = read_table(spark, base, "ingest_ledger",
                        ["process", "file_name", "job_id", "status", "event_ts"])
    finished = F.col("status").isin("SUCCESS", "ERROR")
    latest = F.max(F.when(finished, F.struct(F.col("event_ts"),
                                             (F.col("status") == "ERROR").alias("is_error"))))
    per_file = (ledger.groupBy("process", "file_name")
                .agg(latest.alias("_last"), F.count_distinct("job_id").alias("attempts"))
                .where(F.col("_last").isNotNull()))
    return per_file.select(
        "process", "file_name",
        F.when(F.col("_last.is_error"), F.lit("ERROR")).otherwise(F.lit("SUCCESS")).alias("last_status"),
        F.col("_last.event_ts").alias("last_event_ts"), "attempts")


# ---------------------------------------------------------------------------
# The ingestion job
# ---------------------------------------------------------------------------

def ingest_new_files(staged: DataFrame, ledger: DataFrame, as_of=DEFAULT_AS_OF,
                     days: int = LOOKBACK_DAYS, run_id: str = DEFAULT_RUN_ID,
                     run_ts=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The landing rows, ledger events and outcomes of one run."""
    classified = classify_files(list_files(staged), done_stems(ledger, as_of, days), as_of, days)
    return landing_rows(classified), ledger_events(classified, run_id, run_ts), classified


LANDED_COLUMNS = ["path", "file_name", "stem", "source_file_date", "year", "month", "length",
                  "content"]
LANDED_SCHEMA = ("path string, file_name string, stem string, source_file_date date, "
                 "length bigint, content binary, year string, month string, run_id string")


def land(classified: DataFrame, landing_dir: str, run_id: str) -> DataFrame:
    """Write the files to land and return ``classified`` with what became of them.

    Only this run's partitions (year, month, run id) are written.  Afterwards the
    outcome of a file that did not arrive is ``unreadable``.
    """
    (landing_rows(classified).withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "run_id").parquet(landing_dir))
    arrived = (classified.sparkSession.read.schema(LANDED_SCHEMA).parquet(landing_dir)
               .where(F.col("run_id") == run_id).select("path", F.lit(True).alias("_arrived")).distinct())
    lost = (F.col("outcome") == "landed") & F.col("_arrived").isNull()
    return (classified.drop("content").join(arrived, "path", "left")
            .withColumn("outcome", F.when(lost, "unreadable").otherwise(F.col("outcome"))).drop("_arrived"))


def run_ingest(spark: SparkSession, staged: DataFrame, ledger: DataFrame, landing_dir: str,
               ledger_dir: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS,
               run_id: str | None = None, run_ts=None) -> dict:
    """Land new files, then append their ledger events; returns the summary.

    Each call is a run of its own unless ``run_id`` names one: a run that
    stopped before its ledger events is retried in full under its id, and a
    finished id is refused with ``ValueError``.  Earlier runs' files are never
    touched.  A file that cannot be read gets an error event and the others
    land.  Source files are left in place.
    """
    run_id = run_id or f"{PROCESS}-{uuid.uuid4()}"
    if path_exists(spark, f"{ledger_dir}/run_id={run_id}/_SUCCESS"):
        raise ValueError(f"run {run_id} is finished; its ledger events are in {ledger_dir}")
    classified = classify_files(list_files(staged), done_stems(ledger, as_of, days), as_of, days)
    write_once(ledger_events(land(classified, landing_dir, run_id), run_id, run_ts), f"{ledger_dir}/run_id={run_id}")
    written = spark.read.parquet(f"{ledger_dir}/run_id={run_id}")
    summary = (written.agg(F.count_distinct(F.when(F.col("status") == "SUCCESS", F.col("job_id"))).alias("landed"),
                           F.count_distinct(F.when(F.col("status") == "ERROR", F.col("job_id"))).alias("failed"))
               .first())
    return {"landed": summary["landed"], "failed": summary["failed"],
            "nothing_to_do": summary["landed"] == 0}


# ---------------------------------------------------------------------------
# Rebuilding a landing table, and pulling months from the source
# ---------------------------------------------------------------------------

def completed_files(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every file that the ledger counts as done, by process, with the staged file of
    that name: ``outcome`` is ``landed``, or ``gone`` if none is staged any more."""
    done = last_outcomes(ledger).where(F.col("last_status") == "SUCCESS").select("process", "file_name")
    outcome = F.when(F.col("path").isNull(), "gone").otherwise("landed")
    return (done.join(staged, "file_name", "left").withColumn("outcome", outcome)
            .withColumn("stem", stem("file_name")).withColumn("file_date", filename_date("file_name")))


def restored_files(spark: SparkSession, base: str) -> DataFrame:
    """What rebuilding a lost landing table lands: every file that the ledger counts as
    done, with an error for each that is gone."""
    files = completed_files(_staged(spark, base, with_content=True), _ledger(spark, base))
    there = F.col("outcome") == "landed"
    return files.select("process", "file_name", "path", F.when(there, "landed").otherwise("error").alias("outcome"),
                        F.when(there, year_text("file_date")).alias("year"), F.when(there, month_text("file_date")).alias("month"),
                        "length", "content")


def restore_landing(spark: SparkSession, staged: DataFrame, ledger: DataFrame, landing_dir: str,
                    ledger_dir: str, run_id: str, run_ts=None) -> dict:
    """Land again every file that the ledger counts as done and ``landing_dir`` lacks.

    Files that are there are left alone.  Each file that is gone gets an ERROR event
    under ``ledger_dir/run_id=<run_id>``, so the next ingestion run looks for it
    and a later restoration doesn't count it as done.  A run that stopped is completed
    by calling it again; a finished one is refused with ``ValueError``.  Returns how many
    files were landed and how many are gone.
    """
    if path_exists(spark, f"{ledger_dir}/run_id={run_id}/_SUCCESS"):
        raise ValueError(f"run {run_id} is finished; its ledger events are in {ledger_dir}")
    files = completed_files(staged, ledger)
    missing = files.where(F.col("outcome") == "landed").drop("process").dropDuplicates(["path"])
    if path_exists(spark, landing_dir):
        landed = spark.read.schema(LANDED_SCHEMA).parquet(landing_dir).where(F.col("run_id") != run_id)
        missing = missing.join(landed.select("path"), "path", "left_anti")
    landed = land(missing, landing_dir, run_id)
    gone = files.where(F.col("outcome") == "gone")
    events = [ledger_events(x, run_id, run_ts, process=F.col("process")) for x in (landed.withColumn("process", F.lit(PROCESS)), gone)]
    write_once(events[0].union(events[1]), f"{ledger_dir}/run_id={run_id}")
    counts = dict(spark.read.parquet(f"{ledger_dir}/run_id={run_id}").groupBy("status").agg(F.count_distinct("process", "file_name")).collect())
    return {"landed": counts.get("SUCCESS", 0), "gone": counts.get("ERROR", 0)}


PULLED_SCHEMA = StructType([StructField("path", StringType()), StructField("file_name", StringType()),
                            StructField("length", LongType()), StructField("content", BinaryType())])


def pull_months(spark: SparkSession, fetch: Callable[[int, int], pd.DataFrame | None], as_of=DEFAULT_AS_OF,
                days: int = LOOKBACK_DAYS) -> DataFrame:
    """The source's files of every month that the lookback window touches.

    ``fetch(year, month)`` runs in a task of its own for each month and returns the columns
    of PULLED_SCHEMA.  A month that fails, or for which it returns nothing, gives one
    row with an ``error`` and no file; the others still arrive.
    """
    months = spark.range(1).select(F.explode(month_sequence(F.lit(as_of).cast("date"), days)).alias("day"))
    keys = months.select(F.year("day").alias("year"), F.month("day").alias("month"))
    return fetch_by_key(keys, ["year", "month"], fetch, PULLED_SCHEMA, batch_size=1, nothing="no file").select(
        "year", "month", *PULLED_SCHEMA.names, "error")


# ---------------------------------------------------------------------------
# Check SQL (DuckDB) over the tables registered under their names
# ---------------------------------------------------------------------------

LISTED_FILES_CTE = """
listed AS (
  SELECT path, file_name, length, modified_at, content,
         split_part(file_name, '.', 1) AS stem,
         CAST(try_strptime(nullif(regexp_extract(file_name, '[0-9]{8}'), ''), '%Y%m%d') AS DATE) AS file_date
  FROM staged_files
  WHERE strpos(file_name, '.') > 0 AND NOT starts_with(file_name, '.')
)"""

DONE_STEMS_CTE = """
recent_ledger AS (
  SELECT DISTINCT * FROM ingest_ledger
  WHERE process = 'datapull' AND status IN ('SUCCESS', 'ERROR')
    AND source_file_date >= DATE '2024-01-15'
),
last_per_file AS (
  SELECT file_name, status, event_ts FROM (
    SELECT file_name, status, event_ts,
           row_number() OVER (PARTITION BY file_name
                              ORDER BY event_ts DESC, (status = 'ERROR') DESC) AS rn
    FROM recent_ledger) WHERE rn = 1
),
done AS (
  SELECT split_part(file_name, '.', 1) AS stem, count(*) AS files, max(event_ts) AS last_event_ts
  FROM last_per_file GROUP BY 1 HAVING bool_and(status = 'SUCCESS')
)"""

FILE_MANIFEST_SQL = f"""WITH {LISTED_FILES_CTE}
SELECT path, file_name, length, modified_at, stem FROM listed"""

FILENAME_DATES_SQL = """
SELECT path, file_name,
       CAST(try_strptime(nullif(regexp_extract(file_name, '[0-9]{8}'), ''), '%Y%m%d') AS DATE) AS file_date
FROM staged_files"""

LOOKBACK_FILES_SQL = f"""WITH {LISTED_FILES_CTE}
SELECT path, file_name, stem, file_date FROM listed WHERE file_date >= DATE '2024-01-15'"""

PROCESSED_STEMS_SQL = f"""WITH {DONE_STEMS_CTE}
SELECT stem, files, last_event_ts FROM done"""

NEW_STEMS_SQL = f"""WITH {LISTED_FILES_CTE}, {DONE_STEMS_CTE}
SELECT stem, count(*) AS files, min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM listed WHERE file_date >= DATE '2024-01-15' AND stem NOT IN (SELECT stem FROM done)
GROUP BY stem"""

PENDING_FILE_SUMMARY_SQL = f"""WITH {LISTED_FILES_CTE}, {DONE_STEMS_CTE},
fresh AS (SELECT * FROM listed WHERE file_date >= DATE '2024-01-15'
          AND stem NOT IN (SELECT stem FROM done))
SELECT count(DISTINCT stem) AS new_stems, count(*) AS new_files, count(*) = 0 AS nothing_to_do
FROM fresh"""

CLASSIFIED_CTE = f"""WITH {LISTED_FILES_CTE}, {DONE_STEMS_CTE},
classified AS (
  SELECT l.*, CASE WHEN file_date IS NULL THEN 'error'
                   WHEN stem IN (SELECT stem FROM done) THEN 'known'
                   ELSE 'landed' END AS outcome
  FROM listed l WHERE file_date IS NULL OR file_date >= DATE '2024-01-15'
)"""

INCREMENTAL_INGEST_SQL = f"""{CLASSIFIED_CTE}
SELECT path, file_name, stem, file_date AS source_file_date, outcome FROM classified"""

LANDED_FILES_SQL = f"""{CLASSIFIED_CTE}
SELECT path, file_name, stem, file_date AS source_file_date, strftime(file_date, '%Y') AS year,
       strftime(file_date, '%m') AS month, length, content
FROM classified WHERE outcome = 'landed'"""

INGEST_RUN_SUMMARY_SQL = """
WITH per_file AS (
  SELECT run_id, process, file_name, bool_or(status = 'SUCCESS') AS ok,
         bool_or(status = 'ERROR') AS bad, min(event_ts) AS first, max(event_ts) AS last
  FROM ingest_ledger GROUP BY 1, 2, 3)
SELECT run_id, process, count(*) FILTER (WHERE ok) AS files_succeeded,
       count(*) FILTER (WHERE bad AND NOT ok) AS files_failed,
       min(first) AS started_at, max(last) AS ended_at,
       CAST(floor(epoch(max(last)) - epoch(min(first))) AS BIGINT) AS elapsed_seconds
FROM per_file GROUP BY 1, 2"""

MONTH_SPINE_SQL = """
WITH runs AS (SELECT run_id, process, CAST(min(event_ts) AS DATE) AS as_of
              FROM ingest_ledger GROUP BY 1, 2),
months AS (
  SELECT run_id, process, as_of, CAST(m AS DATE) AS first_day
  FROM runs, LATERAL unnest(generate_series(date_trunc('month', as_of),
                                            date_trunc('month', as_of - INTERVAL 60 DAY),
                                            INTERVAL '-1 month')) AS t(m))
SELECT run_id, process, CAST(year(first_day) AS INTEGER) AS year,
       CAST(month(first_day) AS INTEGER) AS month, strftime(first_day, '%B') AS month_name,
       first_day, CAST(last_day(first_day) AS DATE) AS last_day,
       CAST(date_diff('month', first_day, date_trunc('month', as_of)) AS INTEGER) AS seq
FROM months"""

PERIOD_CHECK_SQL = f"""WITH {LISTED_FILES_CTE}
SELECT CAST(year(file_date) AS INTEGER) AS year, CAST(month(file_date) AS INTEGER) AS month,
       count(*) AS files,
       CASE WHEN year(file_date) > 2024 THEN 'future_year'
            WHEN year(file_date) = 2024 AND month(file_date) > 3 THEN 'future_month'
            ELSE 'valid' END AS status
FROM listed WHERE file_date IS NOT NULL GROUP BY 1, 2, 4"""

FILE_LAST_OUTCOME_SQL = """
WITH finished AS (
  SELECT process, file_name, status, event_ts,
         row_number() OVER (PARTITION BY process, file_name
                            ORDER BY event_ts DESC, (status = 'ERROR') DESC) AS rn
  FROM ingest_ledger WHERE status IN ('SUCCESS', 'ERROR')),
attempts AS (SELECT process, file_name, count(DISTINCT job_id) AS attempts
             FROM ingest_ledger GROUP BY 1, 2)
SELECT f.process, f.file_name, f.status AS last_status, f.event_ts AS last_event_ts, a.attempts
FROM finished f JOIN attempts a USING (process, file_name) WHERE rn = 1"""

RESTORED_FILES_SQL = f"""WITH outcomes AS ({FILE_LAST_OUTCOME_SQL}), dated AS ({FILENAME_DATES_SQL})
SELECT o.process, o.file_name, s.path, CASE WHEN s.path IS NULL THEN 'error' ELSE 'landed' END AS outcome,
       strftime(d.file_date, '%Y') AS year, strftime(d.file_date, '%m') AS month, s.length, s.content
FROM outcomes o LEFT JOIN staged_files s USING (file_name) LEFT JOIN dated d ON d.path = s.path
WHERE o.last_status = 'SUCCESS'"""

STEMS_TO_RETRY_SQL = f"""WITH {DONE_STEMS_CTE}
SELECT split_part(file_name, '.', 1) AS stem, count(*) AS failed_files,
       max(event_ts) AS last_error_ts
FROM last_per_file WHERE status = 'ERROR' GROUP BY 1"""
