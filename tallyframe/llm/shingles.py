"""Word shingles of whole texts as 64-bit hashes, computed over Arrow buffers.

Words are the runs of bytes that are not ASCII white space; A to Z fold to lower
case. A text with fewer words than a shingle has its whole word sequence as its
one shingle; a null, empty or blank text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer text is hashed in steps of whole words.
STEP = 1 << 18


def _mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64, a bijection of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _random(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit integers."""
    return _mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_BYTES = _random(256, 1)[_FOLD]
_PLACES = _random(64, 2)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a text's bytes."""
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    found = []
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + STEP, "right")))
        begin, length = starts[first:last], (ends - starts)[first:last]
        piece = data[begin[0] : ends[last - 1]]
        inside = ~_SPACE[piece]
        heads = np.concatenate(([0], np.cumsum(length)[:-1]))
        place = np.arange(int(length.sum())) - np.repeat(heads, length)
        # letters beyond the table of places get a place of their own by mixing in the turn of the table
        weight = _PLACES[place & 63]
        if length.max() > 64:
            weight = weight + (place >> 6).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) * np.uint64(2)
        found.append(_mix(np.add.reduceat(_BYTES[piece[inside]] * weight, heads) + length.astype(np.uint64)))
        first = last
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(data: np.ndarray, words: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text given as UTF-8 bytes."""
    hashes = _word_hashes(data)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - width + 1 + i]
        total ^= total >> np.uint64(29)
    return np.unique(_mix(total))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copies; null counts as empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_binary())
        if not len(chunk):
            continue
        ends = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        held = chunk.buffers()[2]
        data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.empty(0, np.uint8)
        valid = chunk.is_valid().to_numpy(zero_copy_only=False)
        for i in range(len(chunk)):
            yield data[ends[i] : ends[i + 1]] if valid[i] else data[:0]
