"""Structured Streaming forms of the event-driven jobs.

Each stream reuses the batch transformation of its job, keeps progress in a
checkpoint, and writes every micro-batch under the query's and its own id;
a batch replayed after a failure finds its finished output and does not repeat it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_query(spark: SparkSession, start: Callable[[], StreamingQuery],
                state_partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query, optionally with its own number of state
    partitions.

    A query takes a copy of the session settings when it starts, and a
    restarted query reads the partition count back from its checkpoint, so
    the setting is applied only around the start and then restored.
    """
    if state_partitions is None:
        return start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)


def batch_key(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no query with another checkpoint shares."""
    query = json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]
    return f"{query}-{batch_id}"
