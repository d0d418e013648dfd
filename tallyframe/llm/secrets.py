"""Secrets in texts: known forms, and strings that look drawn at random.

Long runs of encoding characters take a battery of tests. Each says how unlikely the
run is for an ordinary word or name of its length and encoding: its symbols are too
evenly used (chi-squared), and it changes between lower case, upper case, digits and
marks too often (runs). Runs whose neighbouring symbols follow each other (serial
correlation), such as alphabets, are left out. Longer runs give more evidence; within
each class of lengths, the Benjamini-Hochberg rule keeps the expected share of false
finds at 1 % over the whole table. Spark expressions only.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.spans import count, found, listed

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Characters of base64 in either form; other encodings use some of them.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
#: Classes of characters and their numbers; the encoding of a run has those that the run uses.
ALPHABETS = {"[a-z]": 26.0, "[A-Z]": 26.0, "[0-9]": 10.0, "[+/_-]": 2.0}
FALSE_FINDS = 0.01
#: Evidence is counted in tenths of a decimal power, up to this many.
STEPS = 400
#: How often two characters of a name are equal, and how often neighbours differ in their class.
EQUAL, CHANGES = 0.065, 0.2


def known_secrets(text: Column) -> Column:
    """Assigned passwords and keys, access key ids, and long hexadecimal numbers."""
    return F.concat(
        F.filter(found(text, ASSIGN, "assign", 0.9), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 1)) >= 6),
        F.filter(found(text, ACCESS, "access", 0.95, "AKIA"), lambda s: F.length(s["match"]) >= 20),
        found(text, HEX, "hex", 0.8))


def evidence(run: Column) -> Column:
    """Tenths of decimal powers by which a run is too random for a name; 0 where a test speaks against it."""
    n = F.length(run).cast("double")
    letters = F.split(F.lit(ALPHABET), "")
    counts = F.transform(letters, lambda c: (n - F.length(F.replace(run, c, F.lit("")))).cast("double"))
    equal = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * (c - 1) / 2)
    classes_used = sum(F.when(run.rlike(some), size).otherwise(0.0) for some, size in ALPHABETS.items())
    size = F.when(run.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 16.0).when(run.rlike("^(?=.*[2-7])[A-Z2-7]+=*$"), 32.0).otherwise(classes_used)
    pairs = n * (n - 1) / 2
    # fewer equal pairs than a name has; an even use of the inferred alphabet leaves pairs / size of them
    usual = F.greatest(pairs * EQUAL, pairs * 1.6 / size)
    even = (usual - equal) / F.sqrt(usual * 1.5)
    uneven = size / n * (2 * equal + n) - n - (size - 1)  # chi-squared less its mean

    classes = F.translate(run, ALPHABET, "A" * 26 + "a" * 26 + "0" * 10 + "+" * 5)
    runs = F.length(F.regexp_replace(classes, r"(.)\1*+", "x")).cast("double")
    often = (runs - 1 - (n - 1) * CHANGES) / F.sqrt((n - 1) * CHANGES * (1 - CHANGES))

    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c).cast("double"))
    following = F.size(F.filter(F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes)).alias("b")),
                                lambda p: F.abs(p["b"] - p["a"]) <= 1)).cast("double")
    serial = (following / (n - 1) - 3 / size) / F.sqrt(3 / size / (n - 1))

    z = (even + often) / math.sqrt(2)
    # the tail of the normal distribution, exp(-0.416 z^2 - 0.717 z) / 2
    powers = (0.416 * z * z + 0.717 * z + math.log(2)) / math.log(10) * 10
    random = (z > 0) & (uneven < 4 * F.sqrt(2 * size)) & (serial < 4) & (often > 0)
    return F.when(random, F.least(F.floor(powers), F.lit(STEPS))).otherwise(0).cast("int")


def _runs(text: Column) -> Column:
    """Long runs with letters, their evidence and their class of lengths."""
    lettered = F.filter(found(text, RUN, "random", 0.0), lambda s: s["match"].rlike("[A-Za-z]"))
    return F.transform(lettered, lambda s: F.struct(
        s.alias("span"), evidence(s["match"]).alias("power"),
        F.least(F.floor(F.log2(F.length(s["match"]))), F.lit(12)).cast("int").alias("size")))


def least_evidence(counts: list[tuple[int, int, int]], false_finds: float = FALSE_FINDS) -> dict[int, int]:
    """The evidence from which runs count, per class of lengths, from (class, evidence, number)."""
    least = {}
    for size, rows in groupby(sorted(counts, key=lambda r: (r[0], -r[1])), lambda r: r[0]):
        rows = list(rows)
        total, above = sum(n for _, _, n in rows), 0
        for _, power, n in rows:
            above += n
            if power and 10 ** (-power / 10) * total <= false_finds * above:
                least[size] = power
    return least


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the array ``secrets``: start, end, kind, score and match of each span.

    Reads ``docs`` once beforehand to set the evidence that random runs need; that
    depends on how many there are in the whole table. Null and empty texts have no
    secrets. Rows stay as they are; a column ``secrets`` of ``docs`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    counts = (docs.select(F.explode(_runs(text)).alias("run")).groupBy("run.size", "run.power").agg(F.count("*").alias("n"))
              .collect())  # a row per class of lengths and step of evidence, 5,000 at most
    least = least_evidence([tuple(row) for row in counts])
    needed = F.array(*[F.lit(least.get(size, STEPS + 1)) for size in range(13)])
    random = F.transform(F.filter(_runs(text), lambda r: r["power"] >= F.get(needed, r["size"])), lambda r: F.struct(
        r["span"]["start"].alias("start"), r["span"]["end"].alias("end"), r["span"]["kind"].alias("kind"),
        (1 - F.pow(F.lit(10.0), -r["power"] / 10)).alias("score"), r["span"]["match"].alias("match")))
    return docs.withColumn("secrets", F.concat(known_secrets(text), random))


def secrets_in_documents(spark, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in each of ``documents``."""
    spans = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return spans.select(
        "doc_id", *[count("secrets", kind) for kind in KINDS[:3]],
        F.sha2(listed(base, KINDS), 256).alias("base_sha256"), listed(F.col("secrets"), KINDS).alias("spans"))
