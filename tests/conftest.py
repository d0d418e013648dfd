"""Shared fixtures: one local Spark session, table folders and a DuckDB
connection with the same tables registered as views."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from tallyframe.session import build_session, ensure_checkpoint_dir
from tallyframe.sources.tables import FIELDS, table_path

TABLES = list(FIELDS)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tallyframe-tests",
                            {"spark.sql.shuffle.partitions": "8"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="tallyframe-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)


def normalise(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalise(tuple(value))
    return value


def rows_of(records) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def assert_same_rows(df, con, sql):
    """The DataFrame holds exactly the rows of ``sql`` in DuckDB, as a bag."""
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    assert df.columns == names, (df.columns, names)
    left, right = rows_of(df.collect()), rows_of(expected.fetchall())
    assert len(left) == len(right), (len(left), len(right))
    assert left == right


def make_table(spark, name: str, rows: list[dict]):
    """A DataFrame with table ``name``'s declared schema; absent columns are null."""
    from tallyframe.sources.tables import columns_of, schema_ddl

    cols = columns_of(name)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_ddl(name))


def oracle_cases():
    """``(module, query, sql)`` for every query of the library with check SQL."""
    import importlib

    cases = []
    for module_name in ("activity", "addresses", "audit", "ingest", "portfolios", "quotes"):
        module = importlib.import_module(f"tallyframe.plans.{module_name}")
        for attr in dir(module):
            if attr.endswith("_SQL"):
                query = attr[:-4].lower()
                if callable(getattr(module, query, None)):
                    cases.append((module_name, query, getattr(module, attr)))
    return cases
