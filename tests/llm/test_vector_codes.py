"""Vector codes against brute force. The vectors are made up for the tests."""

import hashlib
import math
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.vector_codes import OrchardSearch, codebooks_digest, encode_vectors


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 2**32 - 1), st.integers(1, 60), st.sampled_from([1, 3, 40, 10**8]))
def test_search_finds_the_lowest_of_the_nearest_entries(seed, size, spread):
    chance = np.random.default_rng(seed)
    codebook, vectors = chance.integers(-spread, spread + 1, (size, 3)), chance.integers(-spread, spread + 1, (90, 3))
    apart = ((vectors[:, None] - codebook[None]) ** 2).sum(2)
    for start in (None, chance.integers(0, size, len(vectors))):
        entries, distances = OrchardSearch(codebook).nearest(vectors, start)
        assert (entries == apart.argmin(1)).all() and (distances == apart.min(1)).all()


def by_hand(rows, parts=4):
    """Codes, errors and codebooks by plain loops."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows)
    width = len(kept[0][1]) // parts
    split = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in split[:256]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for v in split:
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else entry for k, entry in enumerate(book)]
    found = [[nearest(part, book) for part, book in zip(v, books)] for v in split]
    errors = defaultdict(int)
    for (_, _, label), x in zip(kept, found):
        errors[label] += sum(d for d, _ in x)
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{k:02x}" for _, k in x), sum(d for d, _ in x), errors[label]) for (i, _, label), x in zip(kept, found)}, hashlib.sha256(numbers.encode()).hexdigest()


def test_codes_equal_plain_loops(spark):
    chance = np.random.default_rng(4)
    rows = [(i * 7 % 401, [float(x) for x in np.float32(chance.normal(size=8))], [0, 0, 1, None][i % 4]) for i in range(401)]
    rows[5] = (rows[5][0], rows[6][1], None)
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] + [0.0] * 7, None), (903, [float("inf")] * 8, 0), (904, [1.0], 0), (905, [], 0)]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], "vec_id long, embedding array<float>, label int, code string")
    coded, codebooks = encode_vectors(table)
    codes, numbers = by_hand(rows)
    assert {r.id: (r.code, r.error, r.label_error) for r in coded.collect()} == codes
    assert codebooks_digest(codebooks) == numbers


def test_few_large_repeated_and_no_vectors(spark):
    rows = [(1, [1e300, 0.0, 0.0, 0.0, 0.0], "a")] * 2 + [(None, [0.0] * 5, None)]
    coded, codebooks = encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert sorted((r.id or 0, r.error, r.label_error) for r in coded.collect()) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert [x.shape for x in codebooks] == [(3, 2), (3, 1), (3, 1), (3, 1)]
    empty, codebooks = encode_vectors(spark.createDataFrame([(1, None, 0)], "vec_id long, embedding array<double>, label int"))
    assert empty.count() == 0 and codebooks_digest(codebooks) == hashlib.sha256(b"").hexdigest()
