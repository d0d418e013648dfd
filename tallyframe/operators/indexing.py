"""Dense row numbering without a global single-task sort.

``row_number()`` over an un-partitioned window moves every row into one
task.  Instead rows are hashed into buckets, numbered inside each bucket,
and shifted by the sizes of the earlier buckets.  The bucket-size table has
exactly ``buckets`` rows, so broadcasting it is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import shared_folder


def dense_index(df: DataFrame, order: Sequence[str], name: str = "idx",
                buckets: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows ``0 .. n-1``, each number used once.

    Which row gets which number is decided by bucket, then by ``order``
    inside the bucket; it is stable for the same input and ``buckets``.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


def batch_numbers(df: DataFrame, order: Sequence[str], size: int, name: str = "batch",
                  buckets: int | None = None) -> DataFrame:
    """Cut the rows into consecutive batches of at most ``size``: numbers run
    from 0 to ``ceil(n / size) - 1`` and every batch but the last is full."""
    indexed = dense_index(df, order, "_idx", buckets)
    return indexed.withColumn(name, F.floor(F.col("_idx") / size).cast("int")).drop("_idx")


def ordered_index(df: DataFrame, order: Sequence[str | Column], name: str = "seq", first: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows ``first, first + 1, ...`` in the order of ``order``.

    Rows are sorted in ranges of ``order``, one range a task, and saved to the shared
    folder with their place; each range then starts where the ones before it end.
    """
    shared_folder(df.sparkSession)  # where checkpoints go
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint().withColumn("_part", part))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))  # a row per range
    return (placed.join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + place + first).drop("_part", "_place", "_before"))
