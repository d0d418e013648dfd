"""Near-duplicate texts by bottom-k sketches of their word shingles.

One hash function orders all shingles; a text's sketch holds its smallest
hashes. Texts that retain the same two neighbouring values meet in an inverted
list. Sketches of the union estimate the similarity of a pair, and the full
shingle sets decide.

Texts with equal shingle sets form one class first, so copies are never paired.
Within a list, members meet its smallest member before anything else; a large
group of near copies becomes one component in a number of pairs that grows with
its size. Only members still in different components are then compared with each
other, in cells of bounded size that return one tie per text, not the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.cells import compare_cells, in_cells, ties, to_compare
from tallyframe.llm.components import components, saved
from tallyframe.llm.shingles import shingle_set, text_bytes
from tallyframe.llm.spans import unused

#: Values in a sketch. At a similarity of 0.8 the estimate strays by 0.05 (one standard deviation).
RETAINED = 64
#: Neighbouring pairs of retained values that lead to a list. A pair of texts at 0.8 misses all with probability 1e-7.
LISTED = 24
#: An estimate this far below the threshold excludes a pair: six standard deviations.
SLACK = 0.3

def _signatures(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for data in text_bytes(batch["text"]):
            found = shingle_set(data, words)
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            sketches.append(found[: LISTED + 1].tobytes())  # those that lead to lists; the rest comes with the full sets
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(sketches, pa.binary())], ["id", "text_key", "n_shingles", "set_key", "sketch"])


def _estimates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of each pair of rows from the sketch of their union.

    Sketches are rows padded with the largest integer.
    """
    both = np.sort(np.concatenate([left, right], axis=1), axis=1)
    pad = both == np.uint64(2**64 - 1)
    same = np.zeros(both.shape, bool)
    same[:, 1:] = (both[:, 1:] == both[:, :-1]) & ~pad[:, 1:]
    rank = np.cumsum(~same & ~pad, axis=1)
    union = np.minimum(rank[:, -1], RETAINED)
    return (same & (rank <= RETAINED)).sum(1) / np.maximum(union, 1)


def _padded(sketches: list[bytes]) -> np.ndarray:
    table = np.full((len(sketches), RETAINED), 2**64 - 1, np.uint64)
    for i, sketch in enumerate(sketches):
        values = np.frombuffer(sketch, np.uint64)
        table[i, : len(values)] = values
    return table


def _estimated(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose estimate reaches ``least``."""
    for batch in batches:
        keep = _estimates(_padded(batch["sketch_a"].to_pylist()), _padded(batch["sketch_b"].to_pylist())) >= least
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _overlapping(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share, from the lists of the values."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    owner, column = owner[counts[value] > 1], column[value[counts[value] > 1]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        start, stop = np.searchsorted(column, [first, first + 4096])
        member = np.zeros((len(sets), int(column[stop - 1]) + 1 - first), np.float32)
        member[owner[start:stop], column[start:stop] - first] = 1
        shared += member @ member.T
    return shared


def _meeting_first(rows: pa.Table, sketches: np.ndarray) -> np.ndarray:
    """Pairs of a cell from different components that share no earlier list."""
    groups = np.unique(np.array(rows["component"].to_pylist(), object), return_inverse=True)[1]
    wanted = to_compare(rows) & (groups[:, None] != groups[None, :])
    if wanted.any():
        runs = sketches[:, :LISTED] * np.uint64(0x9E3779B97F4A7C15) + sketches[:, 1 : LISTED + 1]
        earlier = sketches[:, :LISTED] < np.frombuffer(rows["value"][0].as_py(), np.uint64)[0]
        wanted &= _overlapping([run[some] for run, some in zip(runs, earlier)]) == 0
    return wanted


def _with_partners(rows: pa.Table, least: float) -> pa.RecordBatch:
    """The rows of a cell that have a partner in it whose estimate reaches ``least``."""
    sketches = _padded(rows["sketch"].to_pylist())
    wanted = _meeting_first(rows, sketches)
    if wanted.any():
        sizes = (sketches != np.uint64(2**64 - 1)).sum(1)
        shared = _overlapping([sketch[:size] for sketch, size in zip(sketches, sizes)])
        p, q = np.nonzero(wanted & (shared >= least * np.maximum(sizes[:, None], sizes[None, :])))
        wanted[:] = False
        for i in range(0, len(p), 10_000):
            some = slice(i, i + 10_000)
            wanted[p[some], q[some]] = _estimates(sketches[p[some]], sketches[q[some]]) >= least
    some = rows.drop_columns("sketch").take(np.flatnonzero(wanted.any(0) | wanted.any(1)))
    return pa.RecordBatch.from_arrays([x.combine_chunks() for x in some.columns], some.column_names)


def _linked(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Each row of a cell that has a partner by the full sets, and one row of its group."""
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
    wanted = _meeting_first(rows, _padded([x[:RETAINED].tobytes() for x in sets]))
    if wanted.any():
        both, sizes = _overlapping(sets).astype(np.int64), np.array([len(x) for x in sets])
        wanted &= 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    linked = wanted | wanted.T
    keys, some = np.array(rows["set_key"].to_pylist(), object), linked.any(1)
    return pa.RecordBatch.from_arrays([pa.array(list(keys[x]), pa.binary()) for x in (some, ties(linked)[some])], ["a", "b"])


def _sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["set_key"], pa.array([shingle_set(x, words).tobytes() for x in text_bytes(batch["text"])], pa.binary())],
            ["set_key", "shingles"])


def _confirmed(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["shingles_a"], batch["shingles_b"]):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _both_ends(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of ``values`` for either end."""
    for end in ("a", "b"):
        pairs = pairs.join(values.select(F.col("set_key").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _lists(sketch: Column) -> Column:
    """Structs (list, value) of neighbouring retained values: their hash and the first of them."""
    def run(i: Column) -> Column:
        value = sketch.substr(i * 8 + 1, F.lit(8))
        return F.struct(F.xxhash64(value, sketch.substr(i * 8 + 9, F.lit(8))).alias("list"), value.alias("value"))

    last = F.greatest((F.length(sketch) / 8).cast("int") - 2, F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.least(last, F.lit(LISTED - 1))), run)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by near-equal texts, one row per row of ``docs``.

    Two texts are linked when their sets of ``words``-word shingles overlap in at
    least ``percent`` of their union. Returns ``id``, ``text_key`` (md5 of the
    text), ``n_shingles``, ``group_key`` (null for texts without words, which link
    with nothing) and ``component_id``, the smallest id of the group.

    Null and empty texts have no shingles and keep their own id. Rows that repeat,
    or share an id, are grouped by their texts. A group whose ids are all null has a
    null ``component_id``. An empty table gives no rows. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.md5("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    least = percent / 100 - SLACK
    signatures = saved(texts.mapInArrow(
        lambda batches: _signatures(batches, words),
        f"id {kind}, text_key string, n_shingles long, set_key binary, sketch binary"))
    classes = saved(signatures.where("set_key is not null").groupBy("set_key").agg(
        F.min("text_key").alias("text_key"), F.min("sketch").alias("sketch"), F.min("id").alias("id")))

    listed = classes.select("set_key", F.explode(_lists(F.col("sketch"))).alias("at")).select("set_key", "at.*")
    shared = listed.groupBy("list").agg(F.count("*").alias("members")).where("members > 1")
    listed = saved(listed.join(shared, "list"))
    lists = listed.groupBy("list").agg(F.min("set_key").alias("first"))

    # the full sets of texts that share a list with another, each from one text of its class
    wanted = listed.select("set_key").distinct().join(classes.select("set_key", "text_key"), "set_key")
    once = texts.select("text_key", "text").dropDuplicates(["text_key"])  # copies are combined before they are shuffled
    held = saved(once.join(wanted, "text_key").select("set_key", "text").mapInArrow(
        lambda batches: _sets(batches, words), "set_key binary, shingles binary")).withColumn(
        "sketch", F.substring("shingles", 1, 8 * RETAINED))

    stars = (listed.select("list", "set_key").join(lists, "list").where("set_key <> first")
             .select(F.col("first").alias("a"), F.col("set_key").alias("b")).distinct())
    stars = _both_ends(stars, held, "sketch").select("a", "b", "sketch_a", "sketch_b").mapInArrow(
        lambda batches: _estimated(batches, least), "a binary, b binary")
    links = _both_ends(stars, held, "shingles").select("a", "b", "shingles_a", "shingles_b").mapInArrow(
        lambda batches: _confirmed(batches, percent), "a binary, b binary")
    groups = saved(components(links))

    members = listed.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    open_lists = (members.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low <> high").select("list"))
    cells = in_cells(members.join(open_lists, "list").select("list", "value", "set_key", "component", "members"), "list", "set_key").drop("list")
    kinds = "value binary, set_key binary, component binary, part int, cross boolean, cell long"
    likely = saved(compare_cells(cells.join(held.select("set_key", "sketch"), "set_key").select(*[x.split()[0] for x in kinds.split(", ")], "sketch"),
                                 lambda rows: _with_partners(rows, least), kinds))
    rest = compare_cells(likely.join(held.select("set_key", "shingles"), "set_key"),
                         lambda rows: _linked(rows, percent), "a binary, b binary")
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))

    grouped = classes.select("set_key", "id").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", F.coalesce("component", "set_key").alias("group_key"), "id")
    smallest = grouped.groupBy("group_key").agg(F.min("id").alias("component_id"))
    named = grouped.select("set_key", "group_key").join(smallest, "group_key")
    return signatures.select("id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "id", "text_key", "n_shingles", "group_key",
        F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the smallest ``doc_id``.

    Documents without words stay, each on its own. Columns are unchanged.
    """
    text_key, group_key = unused(docs, "_text_key", "_group_key")
    groups = near_duplicates(docs, words=words, percent=percent).where("group_key is not null").select(
        F.col("text_key").alias(text_key), F.col("group_key").alias(group_key)).distinct()
    marked = docs.withColumn(text_key, F.md5(F.coalesce("text", F.lit("")))).join(groups, text_key, "left")
    # by its id, then by its values where these can be ordered
    plain = [c for c in docs.columns if c != "doc_id" and not any(x in docs.schema[c].dataType.simpleString() for x in ("map<", "variant"))]
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *plain)
    first = marked.where(F.col(group_key).isNotNull()).groupBy(group_key).agg(F.min_by(F.struct(*docs.columns), order).alias("row"))
    return first.select("row.*").union(marked.where(F.col(group_key).isNull()).select(docs.columns))


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Four-word near duplicates among ``documents``: the component of each document and whether it stays."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
