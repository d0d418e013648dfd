"""Writes that are safe to repeat and never replace finished output.

Jobs key their outputs by run or batch id.  A write is skipped when a
complete write of the same key already exists (Spark's commit marker), so a
retried run or a replayed micro-batch neither repeats rows nor replaces
finished files; only the unfinished files of an interrupted attempt at the
same key are rewritten.  Snapshots are written only to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_once(df: DataFrame, path: str, fmt: str = "parquet", **options) -> bool:
    """Write ``df`` to ``path`` unless a complete write is already there.

    Returns whether it wrote.
    """
    if path_exists(df.sparkSession, f"{path.rstrip('/')}/_SUCCESS"):
        return False
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    return True


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a table snapshot to a new location; fails if anything is there."""
    df.write.mode("errorifexists").parquet(path)
