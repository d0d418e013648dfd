"""Removal of repeated passages against brute force. The texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm.repeats import repeated_strings, without_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    found = []
    for x in data:
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if counts[x[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(x, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((len(x), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept))
    return found


def sample():
    chance = random.Random(11)
    prose = lambda n: " ".join(chance.choice(["éclair", "river", "a", "漢字", "stone", "of", "x1", "ü"]) + str(chance.randrange(99)) for _ in range(n))
    passages = [prose(n) for n in (12, 20, 22, 40, 300)]
    texts = [f"{prose(chance.randrange(60))}{chance.choice(passages)}{prose(chance.randrange(60))}" for _ in range(60)]
    texts += [passages[3] * 4, "ab" * 400, "a" * 700, "a" * 199, "b" * 200, "c" * 201, None, "", "short", texts[0], texts[0], passages[4][:-1]]
    return texts + [passages[4][:k] + prose(9) for k in range(300, 330)]


@pytest.mark.parametrize("length,large", [(200, 65536), (200, 3), (64, 65536)])
def test_equals_brute_force(spark, length, large):
    texts = sample()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, text_key string").repartition(5)
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in without_repeats(docs, length=length, large=large).collect()}
    assert got == dict(enumerate(brute_force(texts, length)))


def test_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "q" * 150 + "r" * 150)] * 2 + [(1, None)] * 2, "doc_id long, text string")
    assert sorted((r.id or 0, r.n_removed) for r in without_repeats(docs).collect()) == [(0, 300), (0, 300), (1, 0), (1, 0)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_columns_are_sorted_with_their_common_prefixes():
    chance = np.random.default_rng(2)
    segments = [bytes(chance.integers(97, 99, chance.integers(8, 14)).tolist()) for _ in range(300)]
    before = chance.integers(0, 4, 300)
    got = repeated_strings(segments, before, 6)
    at = {}
    for i, (x, b) in enumerate(zip(segments, before)):
        for k in range(len(x) - 5):
            at.setdefault((k - b, x[k : k + 6]), []).append((i, k - b + before.max()))
    assert {tuple(x) for x in np.argwhere(got)} == {x for group in at.values() if len(group) > 1 for x in group}
