"""Places of regular-expression matches in texts, as Spark expressions.

A span is a struct (start, end, kind, score, match); start and end count code
points, the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string,score:double,match:string>>"


def found(text: Column, pattern: str, kind: str, score: float, needs: str | None = None) -> Column:
    """The leftmost matches of ``pattern`` that don't overlap.

    Texts without the literal ``needs``, which every match must hold, are skipped.
    """
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(score).alias("score"), x["match"].alias("match"))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(x["match"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    present = text.rlike(pattern) if needs is None else text.contains(needs) & text.rlike(pattern)
    return F.when(present, F.aggregate(steps, start, step, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def near_words(text: Column, span: Column, words: str, reach: int = 40) -> Column:
    """Whether the case-insensitive pattern ``words`` matches within ``reach`` characters before or after a span."""
    before = F.greatest(span["start"] - reach, F.lit(0))
    around = F.concat(F.substring(text, before + 1, span["start"] - before), F.lit(" "), F.substring(text, span["end"] + 1, F.lit(reach)))
    return around.rlike(f"(?i){words}")


def count(spans: str, kind: str) -> Column:
    """``n_<kind>``: the number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by start, then by the order of ``kinds``, joined by commas."""
    order = F.array(*[F.lit(k) for k in kinds])
    rows = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(rows), lambda r: F.concat_ws(":", r["kind"], r["start"].cast("string"), r["end"].cast("string"))), ",")


def merged(spans: Column) -> Column:
    """Spans by start, with each run of overlapping ones as one span of the first one's kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def merge(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        return (F.when(s["start"] < last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(s))))

    return F.aggregate(ordered, F.array().cast("array<struct<start:int,end:int,kind:string>>"), merge)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each of the spans of :func:`merged` replaced by its kind in angle brackets."""
    def until(s: Column, i: Column) -> Column:
        last = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return F.concat(F.substring(text, last + 1, s["start"] - last), F.lit("<"), s["kind"], F.lit(">"))

    rest = F.coalesce(F.get(spans, F.size(spans) - 1)["end"], F.lit(0))
    return F.concat(F.array_join(F.transform(spans, until), ""), F.substring(text, rest + 1, F.length(text)))


def unused(docs: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until no column of ``docs`` is called so in any case of letters."""
    taken, found = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
