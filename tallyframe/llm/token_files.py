"""Token ids on disk, in patched frame-of-reference blocks.

Documents lie in ascending order of id, whole ones together in a page of about
65,536 token ids, one row of a Parquet table per page. A page's ids are cut into
blocks of 1,024. Each block stores its minimum and its ids less that minimum, in as
many bits as 99 % of them need; the few larger ones stand in a list of exceptions. An
index of the blocks' first bytes lets a reader unpack any block alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.encoder import encoder, tokenizer_json
from tallyframe.session import shared_folder

PAGE, BLOCK, PERCENTILE = 65_536, 1024, 99

BLOCKS = [("minimum", pa.list_(pa.int64())), ("width", pa.list_(pa.int32())), ("first_byte", pa.list_(pa.int64())),
          ("packed", pa.binary()), ("exception_at", pa.list_(pa.int64())), ("exception", pa.list_(pa.int64()))]


def pack_blocks(ids: np.ndarray) -> dict:
    """The blocks of ``ids`` (unsigned 32-bit), as the columns BLOCKS."""
    if not len(ids):
        return {"minimum": [], "width": [], "first_byte": [], "packed": b"", "exception_at": [], "exception": []}
    rows = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)]).reshape(-1, BLOCK)
    minimum = rows.min(1)
    rest = rows - minimum[:, None]
    place = BLOCK * PERCENTILE // 100
    usual = np.partition(rest, place, axis=1)[:, place]
    width = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.int32)
    large = rest >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    at = np.flatnonzero(large)
    exceptions = rest.ravel()[at]
    kept = np.where(large, np.uint32(0), rest).astype(">u4")
    packed: list[bytes] = [b""] * len(rows)
    for bits in np.unique(width).tolist():
        some = np.flatnonzero(width == bits)
        flat = np.unpackbits(kept[some].view(np.uint8).reshape(len(some), BLOCK, 4), axis=2)[:, :, 32 - bits :]
        for row, data in zip(some.tolist(), np.packbits(flat.reshape(len(some), -1), axis=1)):
            packed[row] = data.tobytes()
    first = np.cumsum([0, *map(len, packed)])[:-1]
    return {"minimum": minimum.astype(np.int64), "width": width, "first_byte": first, "packed": b"".join(packed),
            "exception_at": at, "exception": exceptions.astype(np.int64)}


def unpack_blocks(page: dict, n: int) -> np.ndarray:
    """The first ``n`` ids of the blocks of ``page``."""
    width, first = np.asarray(page["width"], np.int64), np.asarray(page["first_byte"], np.int64)
    data = np.frombuffer(page["packed"], np.uint8)
    rows = np.zeros((len(width), BLOCK), np.uint32)
    for bits in np.unique(width).tolist():
        some = np.flatnonzero(width == bits)
        taken = data[first[some][:, None] + np.arange(BLOCK * bits // 8)]
        flat = np.zeros((len(some), BLOCK, 32), np.uint8)
        flat[:, :, 32 - bits :] = np.unpackbits(taken, axis=1).reshape(len(some), BLOCK, bits)
        rows[some] = np.packbits(flat, axis=2).view(">u4")[:, :, 0]
    rows.ravel()[np.asarray(page["exception_at"], np.int64)] = np.asarray(page["exception"], np.uint32)
    return (rows + np.asarray(page["minimum"], np.uint32)[:, None]).ravel()[:n]


def _pages(batches: Iterable[pa.RecordBatch], definition: str, end: int) -> Iterator[pa.RecordBatch]:
    words, stop, part = encoder(definition), np.array([end], "<u4").tobytes(), TaskContext.get().partitionId()
    start = size = 0
    names: list = []
    held: list[bytes] = []

    def page() -> pa.RecordBatch:
        blocks = pack_blocks(np.frombuffer(b"".join(held), "<u4"))
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([names], pa.list_(pa.int64())),
             pa.array([[len(x) // 4 for x in held]], pa.list_(pa.int64())), *[pa.array([blocks[name]], kind) for name, kind in BLOCKS]],
            ["part", "start", "ids", "lengths", *[name for name, _ in BLOCKS]])

    for batch in batches:
        for name, ids in zip(batch["id"], words.encode_all(text.as_py() or "" for text in batch["text"])):
            names.append(name.as_py())
            held.append(ids + stop)
            size += len(held[-1]) // 4
            if size >= PAGE:
                yield page()
                start, size, names, held = start + size, 0, [], []
    if held:
        yield page()


def write_tokens(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer: str | None = None, end: int = 1) -> None:
    """Writes the token ids of all whole texts to the new folder ``path``, in ascending order of id.

    Ids of documents are integers; null ones come first, and documents that share one
    are ordered by a hash of their text. Each document ends with the id ``end``, which is
    all that a null or empty text has. Other columns are not read.
    """
    definition = tokenizer_json(tokenizer)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = ["id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _pages(batches, definition, end),
        "part int, start long, ids array<long>, lengths array<long>, minimum array<long>, width array<int>, "
        "first_byte array<long>, packed binary, exception_at array<long>, exception array<long>")
     .write.parquet(path))


def _documents(batches: Iterable[pa.RecordBatch], digest_only: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            lengths = np.array(page["lengths"], np.int64)
            ends = np.cumsum(lengths)
            ids = unpack_blocks(page, int(ends[-1])).astype("<u4")
            each = [ids[end - n : end].tobytes() for end, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([page["part"]] * len(each), pa.int32()), pa.array(page["ids"], pa.int64()),
                 pa.array(page["start"] + ends - lengths), pa.array(lengths),
                 pa.array([zlib.crc32(x) for x in each], pa.int64()), pa.array([None if digest_only else x for x in each], pa.binary())],
                ["part", "id", "start", "n_tokens", "ids_crc32", "token_ids"])


def read_tokens(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """The documents of a folder of :func:`write_tokens`.

    One row per document: ``id``, ``start`` (token ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and ``token_ids`` (little-endian unsigned 32-bit; null
    with ``digest_only``). A folder written from an empty table gives no rows.
    """
    pages = spark.read.parquet(path)
    sizes = pages.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row per written part
    found = pages.mapInArrow(lambda batches: _documents(batches, digest_only),
                             "part int, id long, start long, n_tokens long, ids_crc32 long, token_ids binary")
    return found.join(before, "part").select("id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "token_ids")


def token_file_index(spark, sf_dir: str) -> DataFrame:
    """Where each of ``documents`` lies in freshly written token files, and the checksum of its ids as read back."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4()}"
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_tokens(spark, path, digest_only=True).drop("token_ids").withColumnRenamed("id", "doc_id")
