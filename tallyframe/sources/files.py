"""Objects and storage notifications.

``read_objects`` and ``list_folder`` read a folder with Spark's
``binaryFile`` source (bytes only when asked for); ``object_events`` turns
storage notification bodies into one row per announced object.  Note that
``binaryFile`` skips empty files and names starting with ``_`` or ``.``;
callers who need those pass an inventory table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyframe.functions.text import base_name, decode_key

EVENT_SCHEMA = ("Records array<struct<eventTime: string, eventName: string, "
                "s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>>>")


def read_objects(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """``path, modificationTime, length, content`` of the files in ``path``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)


def list_folder(spark: SparkSession, path: str, glob: str = "*.*") -> DataFrame:
    """A non-recursive listing without file bytes: ``path, file_name,
    length, modified_at``."""
    listing = read_objects(spark, path, glob).select("path", "length", "modificationTime")
    return listing.select("path", base_name("path").alias("file_name"), "length",
                          F.col("modificationTime").alias("modified_at"))


def store_of(root: str):
    """The file system that a task reaches ``root`` by, and the folder's path on it.

    ``root`` is a URI (``s3://``, ``hdfs://``, ``file:``) or a local path. Paths below the
    folder are joined to the second value as they are, whatever characters they hold.
    """
    from pyarrow import fs

    if "://" in root and not root.startswith("file:"):
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root.removeprefix("file://").removeprefix("file:")


def read_object(path: str) -> bytes:
    """Bytes of one object, by URI (``s3://``, ``hdfs://``, ``file://``) or local path."""
    filesystem, inner = store_of(path)
    # compression=None: bytes exactly as stored, even for names ending in .gz
    with filesystem.open_input_stream(inner, compression=None) as stream:
        return stream.read()


def with_content(files: DataFrame, path: str = "path", content: str = "content",
                 tasks: int | None = None) -> DataFrame:
    """Add the bytes of each row's file; a file that cannot be read gives no row.

    Used after filtering a listing, so only the selected files are read and
    no bytes pass through a shuffle before that point.  The paths are spread
    over ``tasks`` tasks (four per core by default), which adaptive execution
    would otherwise merge because paths are small, and files pass one by one.
    """
    if content in files.columns:
        return files
    schema = StructType(files.schema.fields + [StructField(content, BinaryType())])

    def read(batches):
        for pdf in batches:
            for i, location in enumerate(pdf[path]):
                try:
                    data = read_object(location)
                except (OSError, ValueError):
                    continue
                yield pdf.iloc[i:i + 1].assign(**{content: [data]})

    tasks = tasks or 4 * files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(tasks, path).mapInPandas(read, schema)


def object_events(events: DataFrame) -> DataFrame:
    """One row per record of every notification, each message counted once.

    Of a redelivered message counts the earliest delivery that has records.
    Bodies that are not JSON or carry no records give no rows.
    """
    read = events.select("message_id", "received_at", "body", F.from_json("body", EVENT_SCHEMA).alias("e"))
    first = (read.where(F.size("e.Records") > 0).groupBy("message_id")
             .agg(F.min_by("e", F.struct("received_at", "body")).alias("e")))
    return message_records(first)


def message_records(messages: DataFrame) -> DataFrame:
    """One row per record of ``messages`` (``message_id`` and the parsed body ``e``)."""
    records = messages.select("message_id", F.posexplode("e.Records").alias("record_index", "r"))
    return records.select(
        "message_id", F.col("record_index").cast("int"),
        F.col("r.s3.bucket.name").alias("bucket"),
        decode_key(F.col("r.s3.object.key")).alias("object_key"),
        base_name(decode_key(F.col("r.s3.object.key"))).alias("file_name"),
        F.col("r.eventName").alias("event_name"),
        F.try_to_timestamp(F.col("r.eventTime")).alias("event_time"))
