"""All-against-all comparison inside buckets of any size, in cells of bounded size.

A bucket with more members than a block is split into parts, and each two parts
meet in a cell of their own. A cell is a run of rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a bucket in one part; a cell holds two parts at most.
BLOCK = 512


def in_cells(members: DataFrame, bucket: str, key: str) -> DataFrame:
    """``members`` once per cell, with ``part``, ``cross`` and ``cell`` added.

    ``bucket`` and ``key`` name the bucket and the member; ``members`` must have a
    column ``members``, the size of the bucket. Where ``cross`` is true, only members
    of different parts are to be compared: each pair then meets in one cell.
    """
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    return (members.withColumn("part", F.pmod(F.xxhash64(key, bucket), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("cross", F.col("part") != F.col("other"))
            .withColumn("cell", F.xxhash64(bucket, F.least("part", "other"), F.greatest("part", "other")))
            .drop("other", "members"))


def to_compare(rows: pa.Table) -> np.ndarray:
    """Which pairs (row, later row) of one or more whole cells are to be compared."""
    parts, cells, cross = (rows[c].to_numpy() for c in ("part", "cell", "cross"))
    wanted = np.triu(cells[:, None] == cells[None, :], 1)
    return wanted & (~cross[:, None] | (parts[:, None] != parts[None, :])) if cross.any() else wanted


def ties(linked: np.ndarray) -> np.ndarray:
    """For each row of a cell, one row of its group under the symmetric matrix ``linked``, the same for the whole group."""
    group = np.arange(len(linked))
    while True:
        lowest = np.minimum(group, np.where(linked, group[None, :], len(linked)).min(1, initial=len(linked)))
        lowest = lowest[lowest]
        if (lowest == group).all():
            return group
        group = lowest


def compare_cells(cells: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str, *order: str,
                  together: int = 1) -> DataFrame:
    """The rows that ``compare`` returns for each cell, a table of its rows in the order of the columns ``order``.

    With ``together``, it gets several whole cells at a time until they have that many rows.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows, last = 0, None
        for batch in batches:
            if not len(batch):
                continue
            names = batch["cell"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(names[1:] != names[:-1]) + 1
            if held and names[0] != last:
                starts = np.concatenate([[0], starts])
            begin = 0
            while (i := np.searchsorted(starts, begin + max(together - rows, 0 if held else 1))) < len(starts):
                held.append(batch.slice(begin, starts[i] - begin))
                yield compare(pa.Table.from_batches(held))
                held, rows, begin = [], 0, int(starts[i])
            held.append(batch.slice(begin))
            rows, last = rows + len(batch) - begin, names[-1]
        if held:
            yield compare(pa.Table.from_batches(held))

    return cells.repartition("cell").sortWithinPartitions("cell", *order).mapInArrow(each, schema)
