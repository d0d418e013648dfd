"""Quality rules that clean line by line, then judge what is left of a document.

Each line is held against rules for punctuation, navigation, boilerplate, symbols,
capitals and repetition. Failing lines are removed; a document that loses more than
half of its words with them is rejected.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: A document is rejected if more than this share of its words stood in failing lines.
MOST_REMOVED = 0.5
#: Phrases of notices that sites put around their texts. A line fails where they make up a quarter of its words or more.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|accept (?:all )?cookies|privacy policy|terms of (?:use|service)|"
    r"licen[cs]ed under|subscribe to our newsletter|click here|sign up now|enable javascript|"
    r"skip to (?:main )?content|share on (?:facebook|twitter)|powered by|"
    r"alle rechte vorbehalten|datenschutzerklärung|cookies akzeptieren|newsletter abonnieren|hier klicken|"
    r"tous droits réservés|politique de confidentialité|accepter les cookies|cliquez ici|"
    r"todos los derechos reservados|política de privacidad|aceptar (?:las )?cookies|haga clic aquí", re.IGNORECASE)
SEPARATORS = re.compile(r"(?:^|\s)[|»›>•·/](?=\s|$)")
#: Marks that end or divide sentences in any script: Unicode's other punctuation, without signs that prose doesn't need.
MARKS = re.compile("[" + re.escape("".join(
    c for c in map(chr, range(0x10000)) if unicodedata.category(c) == "Po" and c not in "\"#%&'*/@\\")) + "]")


def line_fails(line: str, words: list[str], in_table: bool = False) -> str | None:
    """The first rule that a line with these words breaks, or None. Rows of tables may hold any number of separators."""
    n = len(words)
    if n > 1 and not in_table and len(SEPARATORS.findall(line)) * 4 >= n:
        return "navigation"
    if n <= 40 and 4 * sum(len(phrase.split()) for phrase in BOILERPLATE.findall(line)) >= n > 0:
        return "boilerplate"
    if not in_table and sum(map(line.count, SYMBOLS)) > 0.5 * n:
        return "symbols"
    if n >= 5:
        letters = sum(map(str.isalpha, line))
        if letters and sum(map(str.isupper, line)) > 0.7 * letters:
            return "capitals"
        if line.count("!") > 0.3 * n:
            return "exclamation"
    if n >= 10:
        if len(set(words)) < 0.25 * n and max(Counter(words).values()) > 0.2 * n:
            return "repetition"
        if n >= 20 and not in_table and not MARKS.search(line):
            return "punctuation"
    return None


def table_rows(lines: list[str]) -> set[int]:
    """The numbers of lines that stand in a table: three or more different ones in a row, cut by the same number of bars, two at least."""
    found: set[int] = set()
    for bars, rows in groupby(enumerate(lines), lambda row: row[1].count("|")):
        rows = list(rows)
        if bars >= 2 and len({line for _, line in rows}) >= 3:
            found.update(i for i, _ in rows)
    return found


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in three-word windows found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def assess(text: str) -> tuple[int, int, int, int, int, bool, int, int, bool, str]:
    """Measures of a text, its verdict, and the text without failing lines."""
    words = text.encode("utf-8", "replace").split()  # of bytes, split only at ASCII white space
    n = len(words)
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    repeated = repeated_words(words)
    seen: set[str] = set()
    duplicates = removed_lines = removed_words = 0
    kept = []
    lines = text.split("\n")
    tables = table_rows(lines) if text.count("|") >= 6 else ()
    for number, line in enumerate(lines):
        parts = line.split()
        if parts or line.strip(" \t\v\f\r"):
            if line in seen:
                duplicates += 1
            seen.add(line)
            if line_fails(line, parts, number in tables):
                removed_lines += 1
                removed_words += len(parts)
                continue
        kept.append(line)
    base_failed = n < 50 or 100 * repeated > 50 * n
    good = not base_failed and removed_words <= MOST_REMOVED * n
    return (n, word_chars, sum(map(text.count, SYMBOLS)), duplicates, repeated, base_failed,
            removed_lines, removed_words, good, "\n".join(kept))


_FIELDS = [("n_words", pa.int64(), "long"), ("word_chars", pa.int64(), "long"), ("n_symbols", pa.int64(), "long"),
           ("n_dup_lines", pa.int64(), "long"), ("n_repeat_words", pa.int64(), "long"), ("base_failed", pa.bool_(), "boolean"),
           ("n_removed_lines", pa.int64(), "long"), ("n_removed_words", pa.int64(), "long"), ("kept", pa.bool_(), "boolean"),
           ("clean_text", pa.string(), "string")]


def assess_documents(docs: DataFrame, text_column: str = "text", with_text: bool = True) -> DataFrame:
    """The columns of ``docs`` but its text, and the struct ``quality`` of each whole text.

    ``quality`` holds the counts, ``base_failed`` (fewer than 50 words, or more than
    half of them in repeated windows), ``kept`` and ``clean_text``, the text without
    failing lines (null unless ``with_text``). A null or empty text has no words and is
    not kept. Repeated rows stay; an empty table gives no rows; a column ``quality`` of
    ``docs`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("quality", text_column)]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.slice(start, 1000)
                columns = zip(*(assess(text.as_py() or "") for text in some.column(len(others))))
                values = [pa.array(x, kind) for x, (_, kind, _) in zip(columns, _FIELDS)]
                if not with_text:
                    values[-1] = pa.nulls(len(some), pa.string())
                quality = pa.StructArray.from_arrays(values, [name for name, _, _ in _FIELDS])
                yield pa.RecordBatch.from_arrays([*some.columns[: len(others)], quality], [*others, "quality"])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    quality = ", ".join(f"{name}: {kind}" for name, _, kind in _FIELDS)
    return docs.select(*others, text_column).mapInArrow(each, ", ".join([*kinds, f"quality struct<{quality}>"]))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines; ``n_chars`` follows where there is one."""
    good = assess_documents(docs).where("quality.kept").withColumn("text", F.col("quality.clean_text"))
    if "n_chars" in docs.columns:
        good = good.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return good.select(docs.columns)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Measures and verdict of every one of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return assess_documents(docs, with_text=False).select("doc_id", "quality.*").drop("clean_text")
