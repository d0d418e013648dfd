"""Every query with check SQL returns exactly the SQL's rows in DuckDB,
on the regular tables and on the copy with nulls, repeats and odd keys."""

import importlib

import pytest

from tests.conftest import assert_same_rows, oracle_cases

CASES = oracle_cases()


def test_every_family_has_check_sql():
    assert {m for m, _, _ in CASES} == {"activity", "addresses", "audit", "ingest", "portfolios", "quotes"}
    assert len(CASES) >= 45


@pytest.mark.parametrize("module,query,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, sf001, duck001, module, query, sql):
    fn = getattr(importlib.import_module(f"tallyframe.plans.{module}"), query)
    assert_same_rows(fn(spark, sf001), duck001, sql)


@pytest.mark.parametrize("module,query,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd, duck_odd, module, query, sql):
    fn = getattr(importlib.import_module(f"tallyframe.plans.{module}"), query)
    assert_same_rows(fn(spark, odd), duck_odd, sql)
