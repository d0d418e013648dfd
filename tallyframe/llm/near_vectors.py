"""Near-duplicate embeddings by learnt binary codes.

Iterative quantisation (Gong and Lazebnik) learns the rotation under which the
signs of the centred vectors stray least from the vectors; half of the vectors
lie on either side of each bit. Rotations learnt from many starts give each vector 64
values of 16 bits, each the key of a hash table of its own. Evenly spread vectors at a
cosine of 0.93 share no table about once in 20,000 pairs, closer ones more rarely.
The original vectors then decide by their cosine. Larger tables get longer keys, so
that unlike vectors rarely meet, and more hash tables, so that near ones still do.

A pair counts in the first table where it meets, so counts of links need no list
of pairs. Each cell returns a count and one tie per vector, whatever the number of
links inside.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.cells import compare_cells, in_cells, ties, to_compare
from tallyframe.llm.components import components, saved

#: Vectors that the rotation is learnt from, at most. All vectors are indexed.
SAMPLE = 20_000
#: Main axes of the vectors that a rotation turns, at most.
AXES = 64
#: Hash tables by the bytes of their keys; each number misses about as few near pairs.
TABLES = {2: 64, 3: 180, 4: 480}
#: Numbers of different vectors from which keys have three and four bytes.
LONGER = (1 << 21, 1 << 29)
#: Rows of small cells compared in one step, and pairs whose codes are held at a time.
TOGETHER, PAIRS = 256, 50_000


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the projection (dimensions, bits) of iterative quantisation.

    One rotation gives a bit per axis; further ones are learnt from other starts.
    """
    mean = vectors.mean(0)
    centred = vectors - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :AXES]
    random, found = np.random.default_rng(0), []
    while sum(x.shape[1] for x in found) < bits:
        turn = np.linalg.qr(random.normal(size=(axes.shape[1], axes.shape[1])))[0]
        reduced = centred @ axes
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
            turn = (left @ right).T
        found.append(axes @ turn)
    return mean, np.concatenate(found, axis=1)[:, :bits]


def _unit(rows: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)
    # scaled first, so that squares of very large or small numbers stay finite
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codes(batches: Iterable[pa.RecordBatch], mean: np.ndarray, projection: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds the packed vector and its code; vectors of another length than the sample's share one code."""
    for batch in batches:
        packed = [np.asarray(x, np.float64).tobytes() for x in batch["embedding"].to_pylist()]
        codes = [bytes(projection.shape[1] // 8)] * len(packed)
        usual = [i for i, x in enumerate(packed) if len(x) == 8 * len(mean)]
        if usual:
            bits = np.packbits((_unit([packed[i] for i in usual]) - mean) @ projection > 0, axis=1)
            for i, code in zip(usual, bits):
                codes[i] = code.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["label"], batch["copies"], pa.array([len(x) // 8 for x in packed], pa.int32()),
             pa.array(packed, pa.binary()), pa.array(codes, pa.binary())],
            ["key", "label", "copies", "size", "vector", "code"])


def _links(rows: pa.Table, least: float, width: int) -> pa.RecordBatch:
    """Per vector of some cells: the vectors that it links with first here, and one member of its group."""
    keys, copies = np.array(rows["key"].to_pylist(), object), rows["copies"].to_numpy()
    linked = np.zeros((len(keys), len(keys)), bool)
    # cells hold vectors of one length, but neighbouring cells may differ
    sizes = np.array([len(x) for x in rows["vector"].to_pylist()])
    wanted = to_compare(rows)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        vectors = _unit(rows["vector"].take(pa.array(own)).to_pylist())
        wanted[np.ix_(own, own)] &= vectors @ vectors.T >= least
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(keys), -1, width)
    p, q = np.nonzero(wanted)
    for i in range(0, len(p), PAIRS):  # those that met in an earlier table count there
        a, b = p[i : i + PAIRS], q[i : i + PAIRS]
        linked[a, b] = (codes[a] == codes[b]).all(2).argmax(1) == rows["table"].to_numpy()[a]
    linked |= linked.T
    group = ties(linked)
    some = linked.any(1)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(keys[some]), pa.string()), pa.array((linked @ copies)[some], pa.int64()),
         pa.array(list(keys[group[some]]), pa.string())], ["key", "n", "tie"])


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", cosine: float = 0.93, key_bytes: int | None = None) -> DataFrame:
    """Links between vectors of one label with at least ``cosine``, one row per row of ``rows``.

    Returns ``id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable) and ``kept`` (whether that is the row's own id). A null
    label, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing; nor do vectors of different lengths. Equal vectors
    link whatever their number. An empty table gives no rows. ``key_bytes`` sets the length
    of the keys, 2 to 4, which else follows the number of different vectors.
    """
    number = F.col("embedding")
    usable = (F.col("label").isNotNull() & number.isNotNull()
              & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(number, lambda x: x != 0))
    named = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("embedding"),
                        F.col(label_column).alias("label"))
    named = named.withColumn("key", F.when(usable, F.md5(F.concat_ws("|", F.col("label").cast("string"), number.cast("string")))))
    classes = named.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("id").alias("id"))

    sample = classes.select("key", "embedding").orderBy("key").limit(SAMPLE).toPandas()["embedding"].tolist()
    sizes = [len(x) for x in sample]
    usual = max(sorted(set(sizes)), key=sizes.count, default=1)
    vectors = _unit([np.asarray(x, np.float64).tobytes() for x in sample if len(x) == usual] or [np.ones(1).tobytes()])
    width = key_bytes or 2 + int(np.searchsorted(LONGER, classes.count(), "right"))
    mean, projection = learn_rotation(vectors, 8 * width * TABLES[width])
    coded = saved(classes.drop("id").mapInArrow(
        lambda batches: _codes(batches, mean, projection),
        f"key string, label {classes.schema['label'].dataType.simpleString()}, copies long, size int, vector binary, code binary"))

    code = F.col("code")
    tables = F.transform(F.sequence(F.lit(0), F.lit(TABLES[width] - 1)), lambda i: F.struct(
        i.alias("table"), F.xxhash64("label", "size", i, code.substr(width * i + 1, F.lit(width))).alias("bucket")))
    filed = coded.select("key", F.explode(tables).alias("at")).select("key", "at.table", "at.bucket")
    shared = filed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    cells = in_cells(filed.join(shared, "bucket"), "bucket", "key").drop("bucket")
    found = saved(compare_cells(cells.join(coded.select("key", "copies", "vector", "code"), "key"),
                                lambda cell: _links(cell, cosine, width), "key string, n long, tie string", together=TOGETHER))

    groups = components(found.select(F.col("key").alias("a"), F.col("tie").alias("b"))).withColumnRenamed("node", "key")
    known = (classes.select("key", "id", "copies").join(found.groupBy("key").agg(F.sum("n").alias("n")), "key", "left")
             .join(groups, "key", "left").withColumn("component", F.coalesce("component", "key")))
    smallest = known.groupBy("component").agg(F.min("id").alias("smallest"))
    known = known.join(smallest, "component").select("key", "smallest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return named.select("id", "key").join(known, "key", "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id")).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors of one label in ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
