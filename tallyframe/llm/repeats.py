"""Removal of passages that repeat, within a text or across texts, byte by byte.

A byte goes if a string of 200 bytes that covers it also starts anywhere else. The
strings are found in three steps:

1. Every 200-byte string has an anchor, its run of 32 bytes with the smallest hash.
   Equal strings have equal anchors at the same place, so strings whose anchor occurs once
   in the whole table can't repeat. Neighbouring strings with one anchor form a segment.
2. Segments with an anchor in common are laid side by side, aligned at it, and sorted
   column by column from the right, as in the positional Burrows-Wheeler transform
   (Durbin). Each round inserts one symbol of every segment and updates their order and
   the common prefixes of neighbours. A common prefix of 200 bytes marks a repeated string.
   Equal segments enter once, with their number.
3. The marked strings go back to the texts that hold their segments.

Texts are shuffled twice, and only to fetch segments and to cut; all else is rows of
fixed size. Anchors with very many different segments are compared by the hashes of
their strings instead, so no task holds an unbounded group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import saved
from tallyframe.llm.shingles import text_bytes

#: Bytes of an anchor, and bytes of a text looked at in one step.
ANCHOR, STEP = 32, 1 << 18
#: Segments sorted together, if one anchor has no more, and different segments of an anchor that one task takes.
TOGETHER, LARGE = 32_768, 65_536

_TURN = 0x9E3779B97F4A7C15 | 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


_BYTES = _mix(_powers(_TURN, 257)[1:]) | np.uint64(1)
_MASK = np.uint64((1 << 20) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    rows = np.concatenate([values, np.full(-len(values) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


class Segments:
    """Cuts texts into segments for strings of ``length`` bytes."""

    def __init__(self, length: int):
        self.length, self.width = length, length - ANCHOR + 1
        self.powers, self.inverse = _powers(_TURN, STEP + length), _powers(pow(_TURN, -1, 2**64), STEP + length)

    def of(self, data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """Rows (text, anchor hash, content hash, start, strings, bytes before the anchor), as columns.

        ``data`` holds the texts one behind the other, ``ends`` where each ends. Every string
        of a text starts in one segment, the first ``strings`` bytes of it.
        """
        sizes = np.diff(ends, prepend=0)
        for begin in range(0, len(data) - self.length + 1, STEP):
            piece = data[begin : begin + STEP + self.length - 1]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[piece] * self.powers[: len(piece)])])
            hashes = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * self.inverse[: len(sums) - ANCHOR])
            places = np.arange(len(hashes), dtype=np.uint64)
            anchor = (_least(hashes & ~_MASK | places, self.width) & _MASK).astype(np.int64)
            # strings that reach into the next text count for none
            some = slice(np.searchsorted(ends, begin, "right"), np.searchsorted(ends, begin + len(piece), "left") + 1)
            outside = np.zeros(len(anchor) + 1, np.int64)
            last = np.maximum(ends[some] - np.minimum(self.length - 1, sizes[some]), begin) - begin
            np.add.at(outside, np.minimum(last, len(anchor)), 1)
            np.add.at(outside, np.minimum(ends[some] - begin, len(anchor)), -1)
            anchor[np.cumsum(outside[:-1]) > 0] = -1
            first = np.flatnonzero(np.diff(anchor, prepend=-2))
            strings, at = np.diff(first, append=len(anchor)), anchor[first]
            first, strings, at = first[at >= 0], strings[at >= 0], at[at >= 0]
            content = _mix((sums[first + strings - 1 + self.length] - sums[first]) * self.inverse[first])
            text = np.searchsorted(ends, begin + first, "right")
            yield np.stack([text, hashes[at].view(np.int64), content.view(np.int64), begin + first - (ends - sizes)[text], strings, at - first])


def _segments(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    cutter = Segments(length)
    for batch in batches:
        texts = list(text_bytes(batch["text"]))
        ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
        for part in cutter.of(np.concatenate([*texts, np.empty(0, np.uint8)]), ends):
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"].take(pa.array(part[0])), *map(pa.array, part[1:4]), *(pa.array(x.astype(np.int32)) for x in part[4:])],
                ["text_key", "anchor", "content", "start", "strings", "before"])


def repeated_strings(segments: list[bytes], before: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes also occur in another of the segments, aligned at their anchors.

    ``before`` tells how many bytes of each segment lie before its anchor. Returns a
    matrix (segments, places): place 0 is where the segment that reaches furthest before
    its anchor begins.
    """
    n, sizes = len(segments), np.array([len(x) for x in segments])
    shift = before.max() - before
    columns = int((shift + sizes).max())
    grid = np.zeros((n, columns), np.uint16)  # 0: nothing, else the byte and 1
    heads = np.repeat(np.arange(n) * columns + shift - np.cumsum(sizes) + sizes, sizes)
    grid.ravel()[heads + np.arange(len(heads))] = np.frombuffer(b"".join(segments), np.uint8).astype(np.uint16) + 1
    grid = np.ascontiguousarray(grid.T)
    found = np.zeros((columns, n), bool)
    log = np.frexp(np.arange(n + 1))[1] - 1
    order, common = np.arange(n), np.zeros(n, np.uint16)  # common: with the segment before it in order, up to length
    for column in range(columns - 1, -1, -1):
        symbols = grid[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = (symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)
        # the common prefix of two segments is the least one between them in the last order
        last, apart = moved[1:][same], np.diff(moved)[same]
        levels = [common]  # level k: the least of 2**k neighbours
        for k in range(int(log[apart.max(initial=1)])):
            levels.append(levels[k].copy())
            np.minimum(levels[k][: -(1 << k)], levels[k][1 << k :], out=levels[-1][: -(1 << k)])
        table, level = np.concatenate(levels), log[apart]
        least = np.minimum(table[level * n + last - apart + 1], table[level * n + last - (1 << level) + 1])
        common = np.zeros(n, np.uint16)
        common[1:][same] = np.minimum(least + 1, length)
        order = order[moved]
        hit = common >= length
        hit[:-1] |= hit[1:]
        found[column, order[hit]] = True
    return found.T


def _marked(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of repeated strings in the segments of whole anchors: (anchor, content, first, last)."""
    before, strings, copies = (rows[c].to_numpy().astype(np.int64) for c in ("before", "strings", "copies"))
    found = repeated_strings(rows["data"].to_pylist(), before, length)
    places = np.arange(found.shape[1]) - (before.max() - before)[:, None]
    found |= (copies > 1)[:, None] & (places >= 0) & (places < strings[:, None])  # a segment that occurs twice repeats as a whole
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    segment, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1] - 1
    shift = (before.max() - before)[segment]
    some = rows.select(["anchor", "content"]).take(pa.array(segment))
    return pa.RecordBatch.from_arrays([*(x.combine_chunks() for x in some.columns), pa.array(first - shift), pa.array(last - shift)],
                                      ["anchor", "content", "first", "last"])


def _compared(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows of _marked for a task's segments, which come in order of their anchors."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TOGETHER:
            rows = pa.Table.from_batches(held)
            anchors = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if whole:
                yield _marked(rows.slice(0, whole), length)
                held = rows.slice(whole).to_batches()
    if held and sum(map(len, held)):
        yield _marked(pa.Table.from_batches(held), length)


def _fetched(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments wanted of each text."""
    for batch in batches:
        wanted = batch["wanted"].flatten()
        ends = np.diff(batch["wanted"].offsets.to_numpy())
        start, strings = (wanted.field(c).to_numpy() for c in ("start", "strings"))
        owner = np.repeat(np.arange(len(batch)), ends)
        texts = list(text_bytes(batch["text"]))
        data = [texts[i][a : a + n - 1 + length].tobytes() for i, a, n in zip(owner.tolist(), start.tolist(), strings.tolist())]
        names = ["anchor", "content", "strings", "before", "copies"]
        yield pa.RecordBatch.from_arrays([*(wanted.field(c) for c in names), pa.array(data, pa.binary())], [*names, "data"])


def _by_hash(segments: DataFrame, length: int) -> DataFrame:
    """What _marked finds, for segments of very common anchors: their strings meet by hash."""
    places = F.sequence(F.lit(1), F.col("strings"))
    strings = segments.select("anchor", "content", "copies", F.posexplode(F.transform(
        places, lambda i: F.md5(F.col("data").substr(i, F.lit(length))))).alias("first", "string"))
    repeated = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    at = F.col("first").cast("long")
    return strings.join(repeated, "string", "left_semi").select("anchor", "content", at.alias("first"), at.alias("last"))


def repeated_spans(texts: DataFrame, length: int = 200, large: int = LARGE) -> DataFrame:
    """Where repeated strings lie: per text, ``text_key`` and ``spans``, an array of (begin, end) in bytes.

    ``texts`` has a row per document, copies included: ``text_key`` and ``text``. Spans may
    overlap. Texts without any have no row.
    """
    segments = texts.mapInArrow(lambda batches: _segments(batches, length),
                                "text_key binary, anchor long, content long, start long, strings int, before int")
    # saved first, so that the join below reads shuffled rows only and a very common anchor can be split
    shared = saved(segments.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    segments = saved(segments.join(shared, "anchor"))
    first = F.min(F.struct("text_key", "start", "strings", "before")).alias("at")
    different = segments.groupBy("anchor", "content").agg(first, F.count("*").alias("copies"))
    wanted = different.groupBy("at.text_key").agg(F.collect_list(F.struct(
        "anchor", "content", "at.start", "at.strings", "at.before", "copies")).alias("wanted"))
    once = texts.select("text_key", "text").dropDuplicates(["text_key"])  # copies are combined before they are shuffled
    pieces = saved(once.join(wanted, "text_key").select("text", "wanted").mapInArrow(
        lambda batches: _fetched(batches, length), "anchor long, content long, strings int, before int, copies long, data binary"))

    common = pieces.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > large).select("anchor")
    found = (pieces.join(common, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _compared(batches, length), "anchor long, content long, first long, last long")
        .union(_by_hash(pieces.join(common, "anchor", "left_semi"), length)))
    spans = F.struct((F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end"))
    return saved(segments.select("text_key", "anchor", "content", "start").join(saved(found), ["anchor", "content"]).groupBy("text_key").agg(
        F.collect_set(spans).alias("spans")))


def _cut(batches: Iterable[pa.RecordBatch], digests_only: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch["spans"].flatten()
        begin, end = spans.field("begin").to_numpy(), spans.field("end").to_numpy()
        edges = np.concatenate([[0], np.cumsum(np.diff(batch["spans"].offsets.to_numpy()))]).tolist()
        rows = []
        for data, a, b in zip(text_bytes(batch["text"]), edges, edges[1:]):
            change = np.bincount(begin[a:b], minlength=len(data) + 1) - np.bincount(end[a:b], minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            kept = data[~gone].tobytes()
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
            rows.append((len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), None if digests_only else kept))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([batch["text_key"], *map(pa.array, columns, [pa.int64(), pa.int64(), pa.string(), pa.binary()])],
                                         ["text_key", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200,
                    digests_only: bool = False, large: int = LARGE) -> DataFrame:
    """The texts of ``docs`` as UTF-8 bytes without those that a repeated string of ``length`` bytes covers.

    Returns a row per row of ``docs``: ``id``, ``n_bytes`` (of the text), ``n_removed``,
    ``n_spans`` (unbroken runs removed), ``kept_sha256`` and ``kept``, the remaining bytes in
    one piece (null with ``digests_only``). A cut may fall inside a character.

    A string repeats if it also starts at another place of the same text or in any other
    row's text, overlaps included; so texts that occur twice lose all bytes if they are long
    enough. Null texts count as empty. Ids may repeat or be null. An empty table gives no
    rows. Other columns are not read. ``length`` is 32 at least.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    cleaned = rows.select("text_key", "text").dropDuplicates(["text_key"]).join(repeated_spans(rows.select("text_key", "text"), length, large), "text_key").mapInArrow(
        lambda batches: _cut(batches, digests_only), "text_key binary, n_removed long, n_spans long, kept_sha256 string, kept binary")
    whole = F.lit(None).cast("binary") if digests_only else F.col("text").cast("binary")
    own = rows.select("id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256"), whole.alias("whole"))
    return own.join(cleaned, "text_key", "left").select(
        "id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"), F.when(F.col("n_removed").isNull(), F.col("whole")).otherwise(F.col("kept")).alias("kept"))


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats elsewhere in strings of 200 bytes, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), digests_only=True)
    return found.drop("kept").withColumnRenamed("id", "doc_id")
