"""Results do not depend on how the work is partitioned."""

import pytest

from tallyframe.plans import activity, addresses, audit, ingest, quotes
from tests.conftest import rows_of

QUERIES = [addresses.updated_members, addresses.eligible_changes, audit.order_audit,
           ingest.incremental_ingest, activity.range_labels, quotes.quote_fetch_batches,
           quotes.portfolio_quote_panel]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_with_one_or_many_partitions(spark, sf001, query):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set(key, partitions)
            df = query(spark, sf001)
            if query is quotes.quote_fetch_batches:
                df = df.groupBy("batch").count().groupBy("count").count()
            results.append(rows_of(df.collect()))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1]
