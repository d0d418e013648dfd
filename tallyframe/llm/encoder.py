"""Token ids of whole texts, exactly as a tokenizer gives them, at a fraction of the time.

Where a tokenizer drops white space and splits words from numbers and symbols, each
piece has its ids whatever stands around it. Pieces of Latin texts are therefore
looked up, and only new ones go through the tokenizer. Other texts, and other
tokenizers, take the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: The split for which pieces can be looked up: contractions, letters, single digits, runs of symbols.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS, _NUMBERS, _SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
#: The same split for lower-case texts of the Latin-1 characters.
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}{_SPACE}]+")
#: Pieces remembered by a Python worker before it starts anew, about 100 MB.
REMEMBERED = 400_000


def tokenizer_json(path: str | None = None) -> str:
    """The definition of a tokenizer, which jobs carry to their tasks.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes with one tokenizer; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        suffix = parts["model"].get("end_of_word_suffix")
        #: Whether no token ever covers white space or depends on what lies beyond it.
        self.separable = bool(suffix) and splits[0].get("pattern") == {"Regex": SPLIT} and splits[0].get("invert") is True
        self.special = [token["content"] for token in parts.get("added_tokens") or []]
        self._last = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        if self.separable:
            for token, number in self.tokenizer.get_vocab().items():
                self._last[number] = token.endswith(suffix)
        self._known: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        for start in range(0, len(pieces), 10_000):
            some = pieces[start : start + 10_000]
            ids = self._plain(" ".join(some))
            ends = (np.flatnonzero(self._last[np.frombuffer(ids, "<u4")]) + 1) * 4
            begin = 0
            for piece, end in zip(some, ends.tolist(), strict=True):
                self._known[piece] = ids[begin:end]
                begin = end

    def _pieces(self, text: str) -> list[str] | None:
        """The pieces to look up, or None where the tokenizer itself is needed."""
        if not self.separable or any(token in text for token in self.special):
            return None
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return None
        return _PIECES.findall(text.lower())

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; new pieces of neighbouring texts are learnt together."""
        held: list[tuple[str, list[str] | None]] = []
        size = 0
        for text in texts:
            held.append((text, self._pieces(text)))
            size += len(text)
            if size > 500_000:
                yield from self._looked_up(held)
                held, size = [], 0
        yield from self._looked_up(held)

    def _looked_up(self, held: list[tuple[str, list[str] | None]]) -> Iterator[bytes]:
        new = set().union(*(pieces for _, pieces in held if pieces)).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = set().union(*(pieces for _, pieces in held if pieces))
        self._learn(list(new))
        for text, pieces in held:
            yield self._plain(text) if pieces is None else b"".join(map(self._known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, special tokens included."""
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a Python worker, kept from task to task."""
    return Encoder(definition)
