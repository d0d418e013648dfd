"""Near duplicates against brute force. The texts and vectors are made up for the tests."""

import random

import numpy as np
import pytest

from tallyframe.llm.components import components
from tallyframe.llm.near_text import near_duplicates, one_of_each_group
from tallyframe.llm.near_vectors import near_vectors
from tallyframe.llm.shingles import shingle_set


def groups(links, nodes):
    found = {n: n for n in nodes}

    def root(n):
        while found[n] != n:
            n = found[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        found[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (3, 4)]
    got = dict(map(tuple, components(spark.createDataFrame([*links, (None, 7)], "a long, b long")).collect()))
    assert got == groups(links, {x for link in links for x in link})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def sample_texts():
    chance = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [chance.choice(words) for _ in range(chance.choice([4, 9, 40, 300]))]
        for edits in (0, 0, 1, 2, 8):
            copy = list(base)
            for _ in range(min(edits, len(copy) // 4)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            texts.append(" ".join(copy))
    return [*texts, None, "", " \n\t", "one", "ONE", "one two", "é" * 5000, "x " * 5000]


def shingles(text, words):
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


@pytest.mark.parametrize("words", [4, 5])
def test_near_texts_equal_brute_force(spark, words):
    texts = sample_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, component string"), words=words).collect()}
    sets = [shingles(t, words) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups(links, range(len(texts)))
    assert got == {i: (len(sets[i]), expected[i]) for i in range(len(texts))}
    assert len(set(expected.values())) < len(texts) - 12


def test_near_texts_among_many_with_a_common_passage(spark):
    chance, passage = random.Random(6), [f"common{i}" for i in range(60)]
    own = [[f"w{chance.randrange(10**6)}" for _ in range(40)] for _ in range(700)]
    for words in own[:60]:
        copy = list(words)
        for i in chance.sample(range(40), 2):
            copy[i] = "changed"
        own.append(copy)
    texts = [" ".join(words[:i % 40] + passage + words[i % 40:]) for i, words in enumerate(own[:700])]
    texts += [" ".join(words[:i] + passage + words[i:]) for words, i in ((own[700 + i], i % 40) for i in range(60))]
    got = {r.id: r.component_id for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [shingles(t, 5) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(links) > 40 and got == groups(links, range(len(texts)))


def test_a_pair_with_a_low_estimate_is_linked(spark):
    words = sorted((f"w{i}" for i in range(400)), key=lambda w: int(shingle_set(np.frombuffer(w.encode(), np.uint8), 1)[0]))
    # 33 of the 64 smallest hashes are shared, but 320 of all 400
    differing = words[33:64] + words[-49:]
    texts = [" ".join(w for w in words if w not in differing[i::2]) for i in range(2)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=1).collect()
    assert [r.component_id for r in got] == [0, 0]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text, "a"), (1, text + " end", "b"), (1, text + " end", "b"), (None, text, "c"), (7, None, "d"), (8, "other words", None)]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 7, 8]
    assert one_of_each_group(kept.limit(0)).count() == 0
    tagged = spark.createDataFrame([(2, text, {"a": 1}), (1, text, {"b": 2})], "doc_id long, text string, tags map<string, int>")
    assert [(r.doc_id, r.tags) for r in one_of_each_group(tagged).collect()] == [(1, {"b": 2})]


def test_near_vectors_equal_brute_force(spark):
    chance = np.random.default_rng(5)
    base = chance.normal(size=(30, 16))
    vectors = np.concatenate([base, base + chance.normal(size=base.shape) * 0.15, base[:5], base[:5] * 3])
    rows = [(i, [float(x) for x in v], int(i % 30 % 3)) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, rows[0][1], None),
           (n + 4, [None] * 16, 0), (n + 5, [], 0), (n + 6, [1.0, 2.0], 0)]
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a in range(n) for b in range(a) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    expected = groups(links, range(n + len(odd)))
    missed = [i for i in got if got[i] != (sum(i in link for link in links), expected[i], expected[i] == i)]
    assert len(got) == n + len(odd) and len(links) > 20
    assert not missed


@pytest.mark.parametrize("key_bytes", [None, 3])
def test_vectors_just_above_the_threshold_are_linked(spark, key_bytes):
    chance = np.random.default_rng(8)
    first, other = chance.normal(size=(2, 900, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (first * other).sum(1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = np.repeat([0.9301, 0.94, 0.95], 300)[:, None]
    vectors = np.concatenate([first, cosine * first + np.sqrt(1 - cosine**2) * other])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), key_bytes=key_bytes).collect()
    assert len(got) == 1800 and not [r for r in got if (r.n_links, r.component_id) != (1, r.id % 900)]
