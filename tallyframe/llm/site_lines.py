"""Removal of lines that many sites share.

Each line's sites are counted by a HyperLogLog sketch, merged by aggregation, so a
line that stands on every page costs a few hundred bytes. Where the estimate is too
near the threshold to decide, the sites of those lines are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.spans import unused
from tallyframe.operators.skew import salted_join

#: Registers of a sketch as a power of two; estimates stray by 1.04 / sqrt(2 ** REGISTERS).
REGISTERS = 10
#: Estimates within this share of the threshold, four standard deviations, are counted exactly.
NEAR = 4 * 1.04 / 2 ** (REGISTERS / 2)
#: All characters that count as white space around a line.
SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(SPACE))


def shared_lines(docs: DataFrame, text_column: str = "text", site_column: str = "source", sites: int = 10) -> DataFrame:
    """``line`` (a hash) and ``sites`` of the lines that stand in texts of at least ``sites`` sites.

    Blank lines and null sites don't count; white space around a line doesn't matter.
    """
    lines = docs.select(F.col(site_column).alias("site"), F.explode(_lines(F.col(text_column))).alias("line")).select(
        "site", _bare(F.col("line")).alias("line")).where("site is not null and line <> ''").select(
        F.col("site").cast("string").alias("site"), F.xxhash64("line").alias("line"))
    estimated = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("sites"))
    likely = estimated.where(F.col("sites") >= sites * (1 - NEAR) - 1)
    sure = likely.where(F.col("sites") > sites * (1 + NEAR) + 1)
    near = likely.where(F.col("sites") <= sites * (1 + NEAR) + 1).select("line")
    counted = lines.distinct().join(near, "line", "left_semi").groupBy("line").agg(F.count("*").alias("sites"))
    return sure.unionByName(counted.where(F.col("sites") >= sites))


def without_shared_lines(docs: DataFrame, text_column: str = "text", site_column: str = "source", sites: int = 10) -> DataFrame:
    """``docs`` without the lines that at least ``sites`` sites share.

    Adds ``n_lines`` and ``n_removed_lines``. A text without any other line is a
    copy of a whole document rather than a document in a site's frame; it stays as it
    is, for near-duplicate removal to judge. Null texts stay null; repeated rows stay; an
    empty table gives no rows.
    """
    shared = shared_lines(docs, text_column, site_column, sites).select("line")
    key, found, left = unused(docs, "_key", "_shared", "_kept")
    own = docs.select(F.md5(text_column).alias(key), F.explode(F.transform(_lines(F.col(text_column)), lambda x: F.xxhash64(_bare(x)))).alias("line"))
    # one line may stand in a third of all texts
    held = salted_join(own, shared, ["line"], [key]).groupBy(key).agg(F.collect_set("line").alias(found))
    lines = _lines(F.col(text_column))
    kept = F.filter(lines, lambda x: ~F.array_contains(found, F.xxhash64(_bare(x))))
    marked = docs.withColumn(key, F.md5(text_column)).join(held, key, "left").withColumn(left, F.when(F.col(found).isNotNull(), F.array_join(kept, "\n")))
    removes = F.col(left).isNotNull() & F.exists(kept, lambda x: _bare(x) != "")
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return marked.select(
        *[F.when(removes, F.col(left)).otherwise(F.col(c)).alias(c) if c == text_column else F.col(c)
          for c in docs.columns if c not in ("n_lines", "n_removed_lines")],
        F.when(F.col(text_column).isNull(), 0).otherwise(n_lines).alias("n_lines"),
        F.when(removes, n_lines - F.size(kept)).otherwise(0).alias("n_removed_lines"))


def clean_site_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without shared lines, with unchanged columns; ``n_chars`` follows where there is one."""
    cleaned = without_shared_lines(docs)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, length).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def documents_without_shared_lines(spark, sf_dir: str) -> DataFrame:
    """The texts of ``documents`` without lines that ten or more sources share."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return without_shared_lines(docs).select("doc_id", "text", "n_lines", "n_removed_lines")
