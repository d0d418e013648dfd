"""Calling an outside service per key, in batches, on the executors.

Keys are numbered into batches of a fixed size and each batch becomes one
pandas group, so a batch is a bounded unit of work and the number of
concurrent calls is the number of tasks.  A key whose call raises yields an
error row; the other keys of the batch are unaffected.  Fetchers must be
safe to repeat, because a lost task is run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.operators.indexing import batch_numbers


def fetch_by_key(keys: DataFrame, key: str | Sequence[str],
                 fetcher: Callable[..., pd.DataFrame | None],
                 schema: StructType, batch_size: int = 25,
                 batch: str = "batch", tasks: int | None = None, nothing: str = "nothing returned") -> DataFrame:
    """Rows returned by ``fetcher`` for every distinct key.

    ``key`` names one column or several (such as year and month); the fetcher
    takes one argument for each.  Keys with a null are left out.

    ``schema`` describes the fetched columns; the result adds ``batch`` and
    ``error`` (null on success).  A key whose call fails has one row with the
    reason, and so has one for which the fetcher returns nothing, with the text ``nothing``.
    """
    names_of_key = [key] if isinstance(key, str) else list(key)
    distinct = keys.select(*names_of_key).dropna().distinct()
    batched = batch_numbers(distinct, names_of_key, batch_size, batch)
    fields = [f for f in schema.fields if f.name not in (*names_of_key, batch, "error")]
    out_schema = StructType([batched.schema[k] for k in names_of_key] + [batched.schema[batch]]
                            + fields + [StructField("error", StringType())])
    names = [f.name for f in out_schema.fields]

    def run_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        frames = []
        for *values, number in zip(*(pdf[k].tolist() for k in names_of_key), pdf[batch]):
            known = dict(zip(names_of_key, values)) | {batch: number}
            try:
                got = fetcher(*values)
            except Exception as exc:
                frames.append(pd.DataFrame([known | {"error": f"{type(exc).__name__}: {exc}"}]))
                continue
            if got is None or len(got) == 0:
                frames.append(pd.DataFrame([known | {"error": nothing}]))
                continue
            frames.append(got.assign(**known, error=None))
        # as objects, so that whole numbers stay whole beside missing ones
        return pd.concat([f.astype(object) for f in frames], ignore_index=True).reindex(columns=names).astype(object)

    # An explicit number of tasks: adaptive execution would merge the few small keys into one.
    tasks = tasks or 4 * keys.sparkSession.sparkContext.defaultParallelism
    return batched.repartition(tasks, batch).groupBy(batch).applyInPandas(run_batch, out_schema)