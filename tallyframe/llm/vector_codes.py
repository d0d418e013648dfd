"""Short codes for vectors: each vector's parts are replaced by the nearest entries of learnt codebooks.

Vectors become whole numbers and are cut into equal parts. Each part has a codebook of
256 entries, learnt by rounds of assigning every part to its nearest entry and moving
the entries to the means of their parts. A vector is then one byte per part.

The nearest entry is found by Orchard's search ("A fast nearest-neighbor search
algorithm"): every entry keeps a list of the others by distance. The search walks the
list of the best entry so far, jumps to the list of any better one, skips entries that
it has seen, and stops beyond twice the current distance, where none can be nearer.

Each round reads all vectors once and shuffles one row per task and entry; the
codebooks, of fixed size, are all that passes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import saved

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Whole numbers are held within these bounds, so that sums of squares are exact.
LARGEST = 2**27
#: Vectors searched at a time, and entries of a list looked at in one step.
ROWS, STEP = 4096, 8
#: Keys that rows of one label are spread over when they get the label's sum.
SPREAD = 32


class OrchardSearch:
    """Nearest entries of one codebook, an array (entries, dimensions) of whole numbers."""

    def __init__(self, codebook: np.ndarray):
        self.codebook = codebook
        apart = ((codebook[:, None] - codebook[None]) ** 2).sum(2)
        #: Per entry, the others from near to far (equally far ones by index), and their squared distances.
        self.others = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.others, 1)

    def nearest(self, vectors: np.ndarray, start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each vector's nearest entry, the lowest of equally near ones.

        ``start`` names the entries to begin at; the result doesn't depend on it.
        """
        n, size = len(vectors), len(self.codebook)
        best = np.zeros(n, np.int64) if start is None else start.astype(np.int64)
        distance = ((vectors - self.codebook[best]) ** 2).sum(1)
        seen = np.zeros((n, size), bool)
        seen[np.arange(n), best] = True
        place = np.zeros(n, np.int64)  # in the list of the best entry
        active = np.arange(n)
        while len(active):
            columns = place[active, None] + np.arange(STEP)
            inside = columns < size
            columns = np.minimum(columns, size - 1)
            here = best[active, None]
            entries = self.others[here, columns]
            reach = inside & (self.apart[here, columns] <= 4 * distance[active, None])
            row, column = np.nonzero(reach & ~seen[active[:, None], entries])
            vector, entry = active[row], entries[row, column]
            seen[vector, entry] = True
            found = np.full(entries.shape, np.iinfo(np.int64).max)
            found[row, column] = ((vectors[vector] - self.codebook[entry]) ** 2).sum(1)
            least = found.min(1)
            lowest = np.where(found == least[:, None], entries, size).min(1)
            better = (least < distance[active]) | ((least == distance[active]) & (lowest < best[active]))
            moved = active[better]
            best[moved], distance[moved] = lowest[better], least[better]
            place[active] = np.where(better, 0, place[active] + STEP)
            active = active[better | reach[:, -1]]  # lists ascend: beyond the last one in reach there is none
        return best, distance


def _parts(length: int) -> list[slice]:
    """Consecutive parts; where the length can't be divided, the first ones are one longer."""
    edges = np.cumsum([0, *(length // PARTS + (i < length % PARTS) for i in range(PARTS))]).tolist()
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _assigned(packed: list[bytes], searches: list[OrchardSearch], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For some vectors at a time: where they begin, the vectors, and per part the entries and squared distances."""
    for first in range(0, len(packed), ROWS):
        vectors = np.frombuffer(b"".join(packed[first : first + ROWS]), np.int32).reshape(-1, length).astype(np.int64)
        found = [search.nearest(vectors[:, part]) for search, part in zip(searches, _parts(length))]
        yield first, vectors, np.array([x for x, _ in found]), np.array([x for _, x in found])


def _sums(batches: Iterable[pa.RecordBatch], codebooks: list[np.ndarray], length: int) -> Iterator[pa.RecordBatch]:
    """Per part and entry of a task: the sums of the parts assigned to it, and their number."""
    searches = [OrchardSearch(x) for x in codebooks]
    sums, counts = [np.zeros_like(x) for x in codebooks], np.zeros((PARTS, len(codebooks[0])), np.int64)
    for batch in batches:
        for _, vectors, entries, _ in _assigned(batch["vector"].to_pylist(), searches, length):
            for i, part in enumerate(_parts(length)):
                np.add.at(sums[i], entries[i], vectors[:, part])
                counts[i] += np.bincount(entries[i], minlength=counts.shape[1])
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array([sums[i][k].tolist() for i, k in zip(part, entry)], pa.list_(pa.int64())),
         pa.array(counts[part, entry])], ["part", "entry", "sums", "n"])


def _moved(vectors: DataFrame, codebooks: list[np.ndarray], length: int) -> list[np.ndarray]:
    """The codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    rows = vectors.mapInArrow(lambda batches: _sums(batches, codebooks, length), "part int, entry int, sums array<long>, n long")
    longest = max(part.stop - part.start for part in _parts(length))
    total = rows.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(longest)])
    moved = [x.copy() for x in codebooks]
    for row in total.collect():  # a row per entry
        own = moved[row.part][row.entry]
        own[:] = [int(row[f"s{i}"]) // row.n for i in range(len(own))]
    return moved


def _codes(batches: Iterable[pa.RecordBatch], codebooks: list[np.ndarray], length: int) -> Iterator[pa.RecordBatch]:
    searches = [OrchardSearch(x) for x in codebooks]
    for batch in batches:
        for first, vectors, entries, distances in _assigned(batch["vector"].to_pylist(), searches, length):
            some = batch.slice(first, len(vectors))
            codes = [row.tobytes().hex() for row in entries.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([some["id"], some["label"], pa.array(codes), pa.array(distances.sum(0))], ["id", "label", "code", "error"])


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all whole numbers of the codebooks in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def learn_codebooks(vectors: DataFrame, length: int) -> list[np.ndarray]:
    """Codebooks of all rows of ``vectors`` (id, vector: packed 32-bit whole numbers of ``length``).

    They start as the vectors with the smallest ids, ENTRIES at most.
    """
    first = vectors.select("id", "vector").orderBy("id", "vector").limit(ENTRIES).collect()
    start = np.array([np.frombuffer(row.vector, np.int32) for row in first], np.int64).reshape(len(first), length)
    codebooks = [start[:, part] for part in _parts(length)]
    for _ in range(ROUNDS):
        codebooks = _moved(vectors, codebooks, length)
    return codebooks


def _packed(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = batch["numbers"].flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(len(batch), length)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array([row.tobytes() for row in numbers], pa.binary())],
                                         ["id", "label", "vector"])


def encode_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """A code for each vector of ``rows``, and the codebooks that read it.

    The table has ``id``, ``label``, ``code`` (two hex digits per part), ``error`` (the
    squared distance to what the code stands for) and ``label_error``, the sum of the
    errors of all rows of a label; null labels count together.

    Rows whose vector is null or holds null or non-finite components are left out, and so
    are vectors whose length is not the usual one (the shorter of equally frequent
    lengths). Components become ``floor(1024 * x)``, held within plus and minus 2**27.
    Equal vectors get equal codes; rows that repeat or share an id all stay. A table
    without usable vectors gives no rows and empty codebooks. Other columns are not read.
    """
    number = F.col("numbers")
    usable = rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("numbers")).where(
        number.isNotNull() & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = usable.groupBy(F.size("numbers").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    length = usual.length if usual else 0
    whole = F.transform(number, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x * SCALE))))).cast("int"))
    kinds = ", ".join(f"{c} {usable.schema[c].dataType.simpleString()}" for c in ("id", "label"))
    vectors = saved(usable.where(F.size("numbers") == length).withColumn("numbers", whole).mapInArrow(
        lambda batches: _packed(batches, length), f"{kinds}, vector binary"))
    codebooks = learn_codebooks(vectors, length)

    coded = saved(vectors.mapInArrow(lambda batches: _codes(batches, codebooks, length), f"{kinds}, code string, error long"))
    # a label may hold a third of all rows: these are spread, and the label's one sum is copied
    key = F.struct(F.col("label").isNull().alias("none"), "label")
    sums = coded.groupBy(key.alias("key")).agg(F.sum("error").alias("label_error")).withColumn(
        "spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = coded.withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")).withColumn("key", key)
    joined = spread.join(sums, spread["key"].eqNullSafe(sums["key"]) & (spread["spread"] == sums["spread"]))
    return joined.select("id", "label", "code", "error", "label_error"), codebooks


def embedding_codes(spark, sf_dir: str) -> DataFrame:
    """Four-byte codes of ``embeddings``, their errors, and a digest of the codebooks."""
    coded, codebooks = encode_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return coded.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
