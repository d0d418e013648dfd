"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job in this package is written for: adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion from
# measured sizes), UTC wall-clock time and Arrow transfer for the few Python
# steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with ``DEFAULT_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        # Spark creates the folder on its file system (local, HDFS, object store).
        spark.sparkContext.setCheckpointDir(fallback)
        value = fallback
    return value.rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The folder for tables that a job writes on its way, which all executors share.

    That is ``spark.checkpoint.dir``. Where it is unset, a session on one machine uses a
    folder under the SQL warehouse; on a cluster this raises ``ValueError``, because the
    warehouse may then be a local folder of the driver.
    """
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
