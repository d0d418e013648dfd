"""Joins where one side holds hot keys.

When a few keys carry a large share of one side (a symbol held by every
portfolio), a hash join sends all of a hot key's rows to one task.  A salted
join spreads the hot side over ``salts`` sub-keys by a column that varies
within a key, and replicates each row of the other side once per sub-key.
The replicated side grows by the factor ``salts`` only, whatever the data,
so this fits sides that hold few rows per key (a quote per symbol and day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salted_join(hot: DataFrame, other: DataFrame, on: Sequence[str], spread_by: Sequence[str],
                salts: int = 16, how: str = "inner") -> DataFrame:
    """``hot.join(other, on, how)`` with each key of ``hot`` split ``salts`` ways.

    ``spread_by`` are columns of ``hot`` whose hash picks the sub-key.  ``how``
    must keep ``hot`` as the preserved side: ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.  Because every row of ``other`` reaches
    every sub-key, each ``hot`` row meets exactly the rows it would meet
    unsalted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("salted_join keeps the hot side: inner, left, left_semi or left_anti")
    spread = hot.withColumn(SALT, F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int"))
    copies = other.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return spread.join(copies, [*on, SALT], how).drop(SALT)
