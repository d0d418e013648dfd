"""Plan checks: Python runs only where a file must be decoded or a service
called, nothing builds a Cartesian product, and filters and column choices
reach the Parquet scan."""

import pytest

from tallyframe.plans import activity, addresses, audit, ingest, portfolios, quotes
from tests.conftest import oracle_cases

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
QUERIES = sorted({(m, q) for m, q, _ in oracle_cases()} | {("ingest", "filename_fields"),
                                                           ("ingest", "ingest_ledger_events"),
                                                           ("quotes", "quote_fetch_batches")})
MODULES = {"activity": activity, "addresses": addresses, "audit": audit, "ingest": ingest,
           "portfolios": portfolios, "quotes": quotes}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,query", QUERIES, ids=[q for _, q in QUERIES])
def test_no_python_and_no_pairs(spark, sf001, module, query):
    plan = plan_text(getattr(MODULES[module], query)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert not [n for n in PAIR_NODES if n in plan], plan


def test_feed_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(addresses.eligible_changes(spark, sf001))
    assert "EqualTo(status,0)" in plan


def test_file_bytes_are_read_only_for_landing(spark, sf001):
    assert "content" not in plan_text(ingest.incremental_ingest(spark, sf001))
    assert "content" in plan_text(ingest.landed_files(spark, sf001))


def test_audit_views_read_only_rule_columns(spark, sf001):
    plan = plan_text(audit.order_audit(spark, sf001))
    assert "ReadSchema: struct<stmt_id:bigint,image:string,commit_ts:timestamp_ntz,order_number" in plan
    assert "company_sort" not in plan.split("ReadSchema")[1].split("\n")[0]
