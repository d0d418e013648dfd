"""Per-group top rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, by: str | Sequence[str], order: str | Sequence[str],
            n: int = 5) -> DataFrame:
    """The first ``n`` rows per group in ``order``; groups are kept whole.

    A top-n per group, computed with a window limited to ``n`` rows, which
    Spark evaluates with a per-partition group limit before the shuffle.
    """
    keys = [by] if isinstance(by, str) else list(by)
    order_cols = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n).drop("_rank"))