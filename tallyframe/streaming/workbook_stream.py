"""Convert workbooks continuously as their storage notifications arrive.

Repeats are known on two levels. The stream's state remembers every message that
announced something, so a redelivery counts for nothing, even with another body. The
objects of new messages are then held against those announced before, which the job
keeps as a table, so a second notice for an object converts nothing. Each micro-batch
runs the batch conversion on its new objects and writes under the query's and its own id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.workbooks import RESULT_COLUMNS, SHEET, Conversion, write_conversion
from tallyframe.sources.files import EVENT_SCHEMA, message_records
from tallyframe.sources.sinks import path_exists, write_once
from tallyframe.sources.tables import schema_ddl
from tallyframe.streaming import batch_key, start_query


def _first_delivery(key: tuple, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The earliest delivery of a message that hasn't come before; the smallest body if several are as early."""
    if not state.exists:
        state.update((True,))
        yield pd.concat(list(rows)).sort_values(["received_at", "body"]).head(1)


def first_deliveries(events: DataFrame) -> DataFrame:
    """Each message of a notification stream once, with its body; deliveries without records don't count."""
    told = events.select("message_id", "received_at", "body").where(F.size(F.from_json("body", EVENT_SCHEMA)["Records"]) > 0)
    return told.groupBy("message_id").applyInPandasWithState(
        _first_delivery, "message_id string, received_at timestamp, body string", "seen boolean", "append", "NoTimeout")


def new_objects(messages: DataFrame, announced: str, part: str) -> DataFrame:
    """Announced ``.xlsx`` objects of ``messages`` that are in no other part of the table ``announced``, saved there as ``part``."""
    spark = messages.sparkSession
    objects = (message_records(messages.select("message_id", F.from_json("body", EVENT_SCHEMA).alias("e")))
               .where(F.col("object_key").endswith(".xlsx")).select("bucket", "object_key").distinct())
    if path_exists(spark, announced):
        objects = objects.join(spark.read.parquet(announced).where(F.col("batch") != part), ["bucket", "object_key"], "left_anti")
    write_once(objects, f"{announced}/batch={part}")
    return spark.read.parquet(f"{announced}/batch={part}").select("bucket", "object_key")


def stream_workbooks(spark: SparkSession, source: str, files: Callable[[], DataFrame], dest: str,
                     checkpoint: str, sheet: str = SHEET, files_per_batch: int = 1,
                     available_now: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Start the conversion stream over notification rows arriving in ``source``.

    ``files`` returns the table of stored objects; it is called for every
    micro-batch, so workbooks uploaded after the start are found.
    ``state_partitions`` fixes the number of state partitions when the query
    first starts (see ``start_query``)."""
    events = (spark.readStream.schema(schema_ddl("workbook_events"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch_key(spark, checkpoint, batch_id)
        write_conversion(Conversion(None, files(), sheet, announced=new_objects(batch, f"{dest}/announced", part)), dest, part)

    writer = (first_deliveries(events).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return start_query(spark, writer.start, state_partitions)


def read_rows(spark: SparkSession, dest: str) -> DataFrame:
    """The cleaned rows the stream has written."""
    return spark.read.parquet(f"{dest}/rows").select(*RESULT_COLUMNS)
