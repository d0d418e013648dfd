"""Connected components of a table of links, as joins and aggregations.

Each pass turns links into stars (Kiveris et al., "Connected Components in
MapReduce and Beyond"): every node's larger neighbours move to its smallest
neighbour, then every node's smaller neighbours do. Minima are pre-aggregated
and joined back, so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import shared_folder

#: Whether the shuffle files of a query go once it is done. Passes would otherwise pile them up.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's checkpoint folder."""
    spark = df.sparkSession
    shared_folder(spark)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # planned anew, under the setting
    finally:
        spark.conf.set(CLEANUP, before)


def _to_smallest(links: DataFrame, around: DataFrame) -> DataFrame:
    """``links`` (high, low) with each low end moved to the smallest node around it."""
    return links.join(around, "low").where("high > least").select("high", F.col("least").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b), any orderable type.

    ``component`` is the smallest node reachable. Links of a node to itself and
    repeated links change nothing; nulls link nothing; no links give no rows.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    current, before = saved(ordered.distinct()), None
    while True:
        # larger neighbours go to the smallest neighbour of the node, itself included
        around = (current.select("low", F.col("low").alias("least"))
                  .union(current.select("high", "low")).groupBy("low").agg(F.min("least").alias("least")))
        moved = _to_smallest(current, around).distinct()
        # smaller neighbours go to the smallest of them
        smallest = moved.groupBy("high").agg(F.min("low").alias("least"))
        joined = moved.join(smallest, "high")
        current = saved(joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                        .union(smallest.select("high", "least")).distinct())
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    return (current.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(current.select("low", "low").distinct()))
