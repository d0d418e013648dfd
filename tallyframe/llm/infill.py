"""Fill-in-the-middle examples, made with a piece table.

A document is a list of pieces, each a stretch of a buffer that never changes: one
buffer holds the document's text, the other the sentinels. Cutting splits pieces,
an arrangement puts them in another order, and the inverse order gives the text back.
Text is copied only where a caller asks for it; digests read the pieces in turn.

Cuts fall between tokens, a token being a word with the white space before it (white
space at the end of a text is a token of its own). They depend on the id of a document
and a seed alone, so every run makes the same examples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.shingles import text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
#: The parts of a text (0 prefix, 1 middle, 2 suffix) in the order of each form, with the sentinel before each.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}


class Piece(NamedTuple):
    """A stretch of one of a document's buffers."""

    buffer: memoryview
    start: int
    end: int


@dataclass(frozen=True)
class InfillRules:
    """How many documents are rearranged, and how many of those start with their suffix, in percent."""

    seed: int = 42
    rearranged: int = 50
    suffix_first: int = 80


def cut(piece: Piece, *places: int) -> list[Piece]:
    """``piece`` split at ``places``, ascending positions inside it."""
    edges = [0, *places, piece.end - piece.start]
    return [Piece(piece.buffer, piece.start + a, piece.start + b) for a, b in zip(edges, edges[1:])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    marks, arranged = memoryview(SENTINELS), []
    for mark, part in FORMS[form]:
        at = SENTINELS.index(mark)
        arranged += [Piece(marks, at, at + len(mark)), parts[part]]
    return arranged


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of ``output``, an example of ``form``, in the order of the text that it was made from."""
    whole = Piece(memoryview(output), 0, len(output))
    if form == "plain":
        return [whole]
    at = [output.index(mark) for mark, _ in FORMS[form]]
    pieces = cut(whole, *(x for place, (mark, _) in zip(at, FORMS[form]) for x in (place, place + len(mark))))[2::2]
    order = [part for _, part in FORMS[form]]
    return [pieces[order.index(part)] for part in range(3)]


def content(pieces: Iterable[Piece]) -> bytes:
    """The text of ``pieces``."""
    return b"".join(piece.buffer[piece.start : piece.end] for piece in pieces)


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the text of ``pieces``, read piece by piece."""
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.buffer[piece.start : piece.end])
    return found.hexdigest()


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def token_ends(data: np.ndarray) -> np.ndarray:
    """Where each token of a text's UTF-8 bytes ends."""
    if not len(data):
        return np.empty(0, np.int64)
    space = _SPACE[data]
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.append(ends, len(data))


def _examples(batches: Iterable[pa.RecordBatch], rules: InfillRules, digests_only: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for name, data in zip(batch["name"].to_pylist(), text_bytes(batch["text"])):
            text, ends = data.tobytes(), token_ends(data)
            n = len(ends)
            h = [int(x, 16) for x in map(hashlib.sha256(f"{rules.seed}:{name}".encode()).hexdigest().__getitem__,
                                         (slice(0, 8), slice(8, 16), slice(16, 24), slice(24, 32)))]
            whole = Piece(memoryview(text), 0, len(text))
            if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h[2] % 100 >= rules.rearranged:
                form, arranged, chars = "plain", [whole], (None, None)
            else:
                form = "spm" if h[3] % 100 < rules.suffix_first else "psm"
                places = [int(ends[k - 1]) if k else 0 for k in sorted((h[0] % (n + 1), h[1] % (n + 1)))]
                parts = cut(whole, *places)
                arranged = arrange(parts, form)
                # bytes that continue a character don't count
                chars = tuple(int(np.count_nonzero(data[p.start : p.end] & 0xC0 != 0x80)) for p in parts[:2])
            output = content(arranged)
            rows.append((n, form, *chars, None if digests_only else output.decode(), digest(arranged), digest(restore(output, form))))
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(x, kind) for x, kind in zip(columns, kinds))],
                                         ["id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256"])


def infill_examples(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    rules: InfillRules = InfillRules(), digests_only: bool = False) -> DataFrame:
    """One example per row of ``docs``: its text as it is (``plain``) or rearranged (``psm``, ``spm``).

    Returns ``id``, ``n`` (tokens), ``form``, ``prefix_chars`` and ``middle_chars`` (code
    points, null for plain ones), ``output`` (null with ``digests_only``), its
    ``output_sha256``, and ``restored_sha256``, the digest of the text rebuilt from
    ``output`` and ``form``.

    A null text counts as an empty one, which stays plain, as does a text that holds a
    sentinel. Rows that share an id are cut at the same share of their tokens; a null id
    is hashed as an empty one. An empty table gives no rows. Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("name"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(
        lambda batches: _examples(batches, rules, digests_only),
        f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string, restored_sha256 string")


def infill_documents(spark, sf_dir: str) -> DataFrame:
    """How each of ``documents`` is rearranged for training on missing middles, with digests of the example and of the text rebuilt."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return infill_examples(docs, digests_only=True).drop("output").withColumnRenamed("id", "doc_id")
