"""Fill-in-the-middle examples against plain string handling. The texts are made up for the tests."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.infill import FORMS, InfillRules, Piece, arrange, content, cut, infill_examples, restore

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", " \n\t ", "one", " one", "one ", "naïve 漢字 😀 text, with space and more  ", "has <P> in it",
         "has <M> in it", "almost <P > and <<S", "x" * 40000, "many words " * 9000, *[f"text {i} of some {'words ' * i}" for i in range(60)]]


def expected(name, text, seed=42):
    """The example of a text by the stated rule, with slices of strings."""
    text = text or ""
    tokens = TOKEN.findall(text)
    whole = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    h = [int(whole[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    first, last = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, first), (first, last), (last, None)))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_rule_and_give_the_text_back(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(5, "a repeated id", "clash")] * 2,
                                 "doc_id long, text string, output string")
    got = infill_examples(docs).collect()
    assert len(got) == len(TEXTS) + 2
    for row in got:
        text = "a repeated id" if row.n == 3 and row.id == 5 else TEXTS[row.id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(row.id, text)
        assert row.output_sha256 == hashlib.sha256(row.output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {row.form for row in got} == {"plain", "psm", "spm"}
    assert infill_examples(docs.limit(0)).count() == 0


def test_null_ids_and_other_rules(spark):
    docs = spark.createDataFrame([(None, "some words here"), (None, None)], "name string, body string")
    got = infill_examples(docs, "name", "body", InfillRules(seed=1, rearranged=100, suffix_first=0)).collect()
    assert sorted(row.form for row in got) == ["plain", "psm"] and {row.id for row in got} == {None}


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("<>PSM ab"), max_size=30), st.data())
def test_any_cut_of_a_text_without_sentinels_is_restored(text, data):
    text = text.encode()
    if any(mark in text for mark in (b"<P>", b"<S>", b"<M>")):
        return
    places = sorted(data.draw(st.tuples(*[st.integers(0, len(text))] * 2)))
    for form in FORMS:
        output = content(arrange(cut(Piece(memoryview(text), 0, len(text)), *places), form))
        assert content(restore(output, form)) == text
