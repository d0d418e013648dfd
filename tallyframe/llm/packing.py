"""Packing documents into training sequences of fixed length by best fit.

Only the number of pieces of each length matters to the plan: it places runs of
pieces of one length into runs of sequences with equal room, longest first and into
the smallest room that holds them. Pieces then take the planned slots by joining on
their rank among the pieces of their length. The plan has at most a few rows per
length, whatever the number of documents.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.components import saved
from tallyframe.llm.encoder import encoder, tokenizer_json

SEQUENCE = 2048


def best_fit(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts`` pieces of each length in sequences of ``size``.

    Each slot is (length, first rank, end rank, pieces per sequence, first sequence,
    offset): pieces of those ranks fill consecutive sequences from ``offset`` on.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs of sequences (first, number) by room left
    slots, sequences = [], 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        rank, left = 0, counts[length]
        while left:
            fit = next((r for r in range(length, size + 1) if room.get(r)), None)
            if fit is None:
                number = -(-left // (size // length))
                room[size].append((sequences, number))
                sequences += number
                fit = size
            first, number = room[fit].pop()
            each = min(fit // length, left)  # the next piece of this length fits best where the last went
            full = min(number, left // each)
            slots.append((length, rank, rank + full * each, each, first, size - fit))
            room[fit - each * length].append((first, full))
            if full < number:
                room[fit].append((first + full, number - full))
            rank += full * each
            left -= full * each
    return slots


def _pieces(batches: Iterable[pa.RecordBatch], definition: str, end: int, size: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces with their rank among those of their length in this task."""
    words, stop, task = encoder(definition), np.array([end], "<u4").tobytes(), TaskContext.get().partitionId()
    seen = np.zeros(size + 1, np.int64)
    for batch in batches:
        for start in range(0, len(batch), 500):
            some = batch.slice(start, 500)
            rows = []
            for i, ids in enumerate(words.encode_all(text.as_py() or "" for text in some["text"])):
                ids += stop
                for piece, begin in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[begin : begin + 4 * size]
                    length = len(part) // 4
                    rows.append((i, piece, begin // 4, length, zlib.crc32(part), task, seen[length], part if with_ids else None))
                    seen[length] += 1
            take, *columns = zip(*rows) if rows else [()] * 8
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [some["id"].take(pa.array(take, pa.int32())), *[pa.array(x, kind) for x, kind in zip(columns, kinds)]],
                ["id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"])


def pack(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None,
         end: int = 0, size: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Every document as pieces with their places in sequences of at most ``size`` ids.

    A document is its ids and the id ``end``; only longer ones are cut. One row per
    piece: ``id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``ids`` (little-endian unsigned 32-bit; null unless
    ``with_ids``), ``sequence_id`` and ``offset``. Sequences are filled without gaps.

    A null or empty text is the id ``end`` alone. Repeated rows and null ids are packed
    like others; an empty table gives no rows; other columns are not read.
    """
    definition, kind = tokenizer_json(tokenizer), docs.schema[id_column].dataType.simpleString()
    pieces = saved(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        lambda batches: _pieces(batches, definition, end, size, with_ids),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long, ids binary"))

    by_task = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # size rows at most
    before = by_task.select("length", "task", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    slots = docs.sparkSession.createDataFrame(
        best_fit(counts, size), "length long, first long, end long, each long, sequence long, offset long")
    place = F.col("at") - F.col("first")
    return (pieces.join(before, ["length", "task"]).withColumn("at", F.col("before") + F.col("rank"))
            .join(F.broadcast(slots), "length").where("at >= first and at < end")
            .select("id", "piece", "start", "length", "ids_crc32", "ids",
                    (F.col("sequence") + F.floor(place / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("offset") + place % F.col("each") * F.col("length")).alias("offset")))


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """The place of every piece of ``documents`` in sequences of 2048 token ids."""
    packed = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_ids=False)
    return packed.drop("ids").withColumnRenamed("id", "doc_id")
