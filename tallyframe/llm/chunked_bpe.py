"""BPE encoding that encodes text shared between documents once.

A rolling hash over 16 characters cuts texts where their content says so, so copies
of a passage fall into equal chunks wherever they stand. Each Python worker keeps the
ids of the chunks it has met. Where two chunks meet, the word that the cut broke is
encoded again with its neighbours; the window grows until the ids on both sides agree
with those of the chunks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.encoder import Encoder, encoder, tokenizer_json

#: Characters between cuts: at least this many, and on average AVERAGE more.
LEAST, AVERAGE = 256, 1024
#: Characters of chunks remembered by a Python worker before it starts anew.
REMEMBERED = 16_000_000
_SPACE = re.compile(r"[ \t-\r]+")


def cuts(text: str) -> list[int]:
    """Positions at which ``text`` is cut, from its content alone."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) <= LEAST:
        return []
    window = codes * np.uint64(0x9E3779B97F4A7C15)
    factor = 0xD6E8FEB86659FD93
    for step in (1, 2, 4, 8):  # the hash of 2, 4, 8 and 16 characters
        window[step:] = window[step:] + window[:-step] * np.uint64(factor)
        factor = factor * factor % 2**64
    found, last = [], 0
    for place in (np.flatnonzero((window >> np.uint64(40)) % np.uint64(AVERAGE) == 0) + 1).tolist():
        if place - last >= LEAST and place < len(text):
            found.append(place)
            last = place
    return found


@dataclass(slots=True)
class Chunk:
    """A chunk as a broken word, whole words with their ids, and another broken word."""

    head: str
    whole: str
    ids: bytes
    tail: str
    unbroken: bool  # no white space at all: the chunk lies within one word


class ChunkEncoder:
    """Encodes texts chunk by chunk with a memory of chunks."""

    def __init__(self, words: Encoder):
        self.words = words
        self._chunks: dict[str, Chunk] = {}
        self._held = 0
        self.reused = 0

    def _chunk(self, text: str) -> Chunk:
        known = self._chunks.get(text)
        if known is not None:
            self.reused += 1
            return known
        first = _SPACE.search(text)
        if first is None:
            chunk = Chunk(text, "", b"", "", True)
        else:
            last = max(text.rfind(c) for c in " \t\n\v\f\r") + 1
            whole = text[first.start() : last]
            chunk = Chunk(text[: first.start()], whole, self.words.encode(whole), text[last:], False)
        if self._held > REMEMBERED:
            self._chunks.clear()
            self._held = 0
        self._chunks[text] = chunk
        self._held += len(text)
        return chunk

    def _repaired(self, before: str, broken: str, after: str) -> bytes:
        """The ids of ``broken``, encoded between whole words until those keep their ids."""
        context = 1
        while True:
            left = " ".join(_SPACE.split(before[-32 * context :].strip())[-context:])
            right = " ".join(_SPACE.split(after[: 32 * context].strip())[:context])
            start, end = self.words.encode(left), self.words.encode(right)
            ids = self.words.encode(f"{left} {broken} {right}")
            if ids.startswith(start) and ids.endswith(end) and len(ids) >= len(start) + len(end):
                return ids[len(start) : len(ids) - len(end)]
            if 32 * context > max(len(before), len(after)):
                return self.words.encode(broken)
            context *= 2

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, equal to encoding it whole."""
        if not self.words.separable or any(token in text for token in self.words.special):
            return self.words.encode(text)
        places = [0, *cuts(text), len(text)]
        found, broken, before = [], [], ""
        for start, end in zip(places, places[1:]):
            chunk = self._chunk(text[start:end])
            broken.append(chunk.head)
            if chunk.unbroken:
                continue
            if word := "".join(broken):
                found.append(self._repaired(before, word, chunk.whole))
            found.append(chunk.ids)
            broken, before = [chunk.tail], chunk.whole
        if word := "".join(broken):
            found.append(self._repaired(before, word, ""))
        return b"".join(found)


_encoders: dict[int, ChunkEncoder] = {}


def _encoded(batches: Iterable[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    words = encoder(definition)
    chunks = _encoders.setdefault(id(words), ChunkEncoder(words))
    for batch in batches:
        texts = batch["text"]
        for start in range(0, len(texts), 500):
            some = batch.slice(start, 500)
            ids = [chunks.encode(text.as_py() or "") for text in some["text"]]
            yield pa.RecordBatch.from_arrays([some["id"], pa.array(ids, pa.binary())], ["id", "ids"])


def _digests(batches: Iterable[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    words = encoder(definition)
    for batch in _encoded(batches, definition):
        ids = batch["ids"].to_pylist()
        decoded = [hashlib.sha256(words.decode(x).encode()).hexdigest() for x in ids]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([len(x) // 4 for x in ids], pa.int64()),
             pa.array([hashlib.sha256(x).hexdigest() for x in ids]), pa.array(decoded)],
            ["id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     tokenizer: str | None = None) -> DataFrame:
    """``id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    The ids equal those of the tokenizer at path ``tokenizer`` without added special
    tokens. A null text counts as empty and has no ids. Repeated rows stay; an empty
    table gives no rows; other columns are not read.
    """
    definition = tokenizer_json(tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        lambda batches: _encoded(batches, definition), f"id {kind}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``id`` and ``text`` of the rows of :func:`encode_documents`, special tokens included."""
    definition = tokenizer_json(tokenizer)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        for batch in batches:
            texts = [words.decode(x or b"") for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], ["id", "text"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(decoded, f"id {kind}, text string")


def encoding_digests(spark, sf_dir: str) -> DataFrame:
    """Number and digest of the token ids of each of ``documents``, and the digest of their decoded text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    definition = tokenizer_json()
    return docs.mapInArrow(lambda batches: _digests(batches, definition),
                           "id long, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", "doc_id")
