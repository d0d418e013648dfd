"""Ingest staged files continuously as they arrive.

The outcome of a file depends only on the file and on the ledger as it
stood when ingestion started, so each micro-batch is classified with the
batch job's rules against that fixed ledger: every file of a new stem lands
(each exactly once, whatever the order or grouping of arrivals), files
dated before the cutoff are dropped, unreadable names get an error event.
The events this stream writes go to its own folder, so a restart sees the
same starting ledger and neither repeats nor skips a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.streaming import batch_key, start_query
from tallyframe.plans.ingest import (DEFAULT_AS_OF, DEFAULT_RUN_ID, LANDED_COLUMNS, LANDED_SCHEMA,
                                     LOOKBACK_DAYS, classify_files, done_stems, land, ledger_events,
                                     list_files)
from tallyframe.sources.sinks import write_once
from tallyframe.sources.tables import schema_ddl


def stream_ingest(spark: SparkSession, source: str, ledger: DataFrame, dest: str,
                  checkpoint: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS,
                  run_id: str = DEFAULT_RUN_ID, run_ts=None, files_per_batch: int = 1,
                  available_now: bool = True,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Start the ingestion stream over staged-file rows arriving in ``source``.

    Landed files go to ``dest/landed`` partitioned by year, month and
    micro-batch; ledger events to ``dest/ledger/batch_id=<query>-<n>``.
    ``state_partitions`` fixes the number of state partitions when the query
    first starts (see ``start_query``).
    """
    done = done_stems(ledger, as_of, days).select("stem").checkpoint(eager=True)
    clock = run_ts if run_ts is not None else str(as_of) + " 00:00:00"
    staged = (spark.readStream.schema(schema_ddl("staged_files"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch_key(spark, checkpoint, batch_id)
        classified = classify_files(list_files(batch), done, as_of, days)
        write_once(ledger_events(land(classified, f"{dest}/landed", part), run_id, clock),
                   f"{dest}/ledger/batch_id={part}")

    writer = staged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return start_query(spark, writer.start, state_partitions)


def read_landed(spark: SparkSession, dest: str) -> DataFrame:
    """The landing table, partition values read as the text they were written as."""
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{dest}/landed").select(*LANDED_COLUMNS)
