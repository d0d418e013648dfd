"""Table updates expressed as joins: each returns the next snapshot.

Parquet tables are immutable, so an ``UPDATE ... FROM`` becomes a left join
of the target with the changes and a ``when(matched, new).otherwise(old)``
per assigned column.  ``coalesce`` would be wrong: it cannot assign a null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED = "_matched"


def update_from(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                assignments: Mapping[str, Column],
                extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Apply ``assignments`` (expressions over the joined row) to rows of
    ``target`` that have a row in ``changes``; ``changes`` holds at most one
    row per key.  Columns and their order are those of ``target``, followed
    by ``extra`` columns computed on the joined row (old values, flags)."""
    joined = target.alias("t").join(changes.withColumn(MATCHED, F.lit(True)).alias("c"),
                                    list(keys), "left")
    hit = F.coalesce(F.col(f"c.{MATCHED}"), F.lit(False))
    out = []
    for name in target.columns:
        old = F.col(name) if name in keys else F.col(f"t.{name}")
        if name in assignments:
            out.append(F.when(hit, assignments[name]).otherwise(old).alias(name))
        else:
            out.append(old.alias(name))
    out.extend(expr.alias(name) for name, expr in (extra or {}).items())
    return joined.select(*out)


def set_status(table: DataFrame, keys_df: DataFrame, keys: Sequence[str],
               value: int = 1, column: str = "status") -> DataFrame:
    """Set ``column`` to ``value`` on every row whose key is in ``keys_df``."""
    marks = keys_df.select(*keys).distinct()
    return update_from(table, marks, keys, {column: F.lit(value).cast("int")})


def reset_status(table: DataFrame, column: str = "status", applied: int = 1,
                 pending: int = 0) -> DataFrame:
    """Turn applied rows back into pending ones; other values are kept."""
    return table.withColumn(column, F.when(F.col(column) == applied, F.lit(pending).cast("int"))
                            .otherwise(F.col(column)))


def with_reasons(df: DataFrame, checks: Mapping[str, Column], name: str = "reasons") -> DataFrame:
    """Add the names of the failed checks, in the given order; a check whose
    expression is true has failed."""
    failed = [F.when(cond, F.lit(reason)) for reason, cond in checks.items()]
    return df.withColumn(name, F.array_compact(F.array(*failed)))


def split_rejects(df: DataFrame, checks: Mapping[str, Column],
                  name: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows: every row lands in exactly one of them."""
    marked = with_reasons(df, checks, name)
    return marked.where(F.size(name) == 0).drop(name), marked.where(F.size(name) > 0)
