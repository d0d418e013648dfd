"""Job-level writes and the storage listing."""

import os
import tempfile

from tallyframe.plans.audit import order_alerts, order_audit, run_order_audit
from tallyframe.plans.ingest import list_files
from tallyframe.sources.files import list_folder, read_objects
from tallyframe.sources.tables import ORDER_COLUMNS, read_table


def test_audit_job_writes_full_rows_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="audit-job-")
    images = read_table(spark, sf001, "order_images")
    for _ in range(2):
        run_order_audit(images, f"{work}/audit", f"{work}/alerts", batch="2024-01-16")
    audit = spark.read.parquet(f"{work}/audit")
    assert set(ORDER_COLUMNS) <= set(audit.columns)
    assert audit.count() == order_audit(spark, sf001).count()
    assert spark.read.parquet(f"{work}/alerts").count() == order_alerts(spark, sf001).count()


def test_listing_a_folder_feeds_the_ingestion_rules(spark):
    folder = tempfile.mkdtemp(prefix="staging-")
    for name, body in [("A_x_20240301.txt", b"1"), ("A_x_20240302.txt.gz", b"2"),
                       ("README", b"r"), ("_hidden_20240301.txt", b"h"), ("empty_20240301.txt", b"")]:
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(body)
    listed = list_files(list_folder(spark, folder))
    # binaryFile skips names starting with '_' and empty files; README has no dot
    assert sorted(r.file_name for r in listed.collect()) == ["A_x_20240301.txt",
                                                             "A_x_20240302.txt.gz"]
    assert {r.stem for r in listed.collect()} == {"A_x_20240301", "A_x_20240302"}
    assert read_objects(spark, folder, "*.gz").first().content == b"2"


def test_snapshot_never_replaces_and_batches_write_once(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from tallyframe.sources.sinks import write_once, write_snapshot

    work = tempfile.mkdtemp(prefix="sinks-")
    first = spark.createDataFrame([(1,)], "x int")
    write_snapshot(first, f"{work}/snap")
    with pytest.raises(AnalysisException):
        write_snapshot(spark.createDataFrame([(2,)], "x int"), f"{work}/snap")
    assert write_once(first, f"{work}/batch=1") is True
    assert write_once(spark.createDataFrame([(2,), (3,)], "x int"), f"{work}/batch=1") is False
    assert [r.x for r in spark.read.parquet(f"{work}/batch=1").collect()] == [1]
    assert [r.x for r in spark.read.parquet(f"{work}/snap").collect()] == [1]


def test_landing_from_a_storage_listing_reads_only_landed_files(spark):
    import datetime as dt

    from tallyframe.plans.ingest import run_ingest
    from tests.conftest import make_table

    folder = tempfile.mkdtemp(prefix="staging-land-")
    files = {"M_d_20240301.txt": b"new", "M_d_20240302.txt.gz": b"\x1f\x8bzz",
             "M_d_20230101.txt": b"old"}
    for name, body in files.items():
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(body)
    ledger = make_table(spark, "ingest_ledger", [])
    work = tempfile.mkdtemp(prefix="land-")
    summary = run_ingest(spark, list_folder(spark, folder), ledger, f"{work}/landed",
                         f"{work}/ledger", "2024-03-15", 60, "run-1", dt.datetime(2024, 3, 15))
    assert summary["landed"] == 2
    landed = {r.file_name: bytes(r.content) for r in spark.read.parquet(f"{work}/landed").collect()}
    assert landed == {k: v for k, v in files.items() if "2024" in k}


def test_runs_without_an_id_keep_each_others_files_and_events(spark):
    import pytest

    from tallyframe.plans.ingest import run_ingest
    from tests.conftest import make_table

    folder, work = tempfile.mkdtemp(prefix="staging-runs-"), tempfile.mkdtemp(prefix="runs-")
    ledger = make_table(spark, "ingest_ledger", [])

    def put(name):
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(name.encode())

    put("M_d_20240301.txt")
    assert run_ingest(spark, list_folder(spark, folder), ledger, f"{work}/landed", f"{work}/ledger")["landed"] == 1
    put("M_d_20240302.txt")
    grown = spark.read.parquet(f"{work}/ledger").select(*ledger.columns)
    assert run_ingest(spark, list_folder(spark, folder), grown, f"{work}/landed", f"{work}/ledger", run_id="b")["landed"] == 1
    landed = {r.file_name for r in spark.read.parquet(f"{work}/landed").collect()}
    assert landed == {"M_d_20240301.txt", "M_d_20240302.txt"}
    events = spark.read.parquet(f"{work}/ledger").where("status = 'SUCCESS'").collect()
    assert sorted(r.file_name for r in events) == sorted(landed)
    with pytest.raises(ValueError, match="finished"):
        run_ingest(spark, list_folder(spark, folder), grown, f"{work}/landed", f"{work}/ledger", run_id="b")


def test_an_unreadable_file_gets_an_error_event_and_the_rest_land(spark):
    from tallyframe.plans.ingest import run_ingest
    from tests.conftest import make_table

    folder, work = tempfile.mkdtemp(prefix="staging-bad-"), tempfile.mkdtemp(prefix="bad-")
    for day in range(1, 9):
        with open(os.path.join(folder, f"M_d_2024030{day}.txt"), "wb") as handle:
            handle.write(b"x")
    listed = list_folder(spark, folder)
    gone = listed.limit(1).selectExpr("concat(path, '.gone') path", "'M_e_20240301.txt' file_name", "length", "modified_at")
    summary = run_ingest(spark, listed.union(gone), make_table(spark, "ingest_ledger", []), f"{work}/landed", f"{work}/ledger")
    assert (summary["landed"], summary["failed"]) == (8, 1)
    errors = spark.read.parquet(f"{work}/ledger").where("status = 'ERROR'").collect()
    assert [r.message for r in errors] == ["cannot read file M_e_20240301.txt"]
    written = [f for _, _, files in os.walk(f"{work}/landed") for f in files if f.endswith(".parquet")]
    assert len(written) > 1  # several tasks share a month


def test_fetching_by_year_and_month_uses_several_tasks(spark):
    import pandas as pd

    from tallyframe.operators.fetch import fetch_by_key

    months = spark.range(48).selectExpr("cast(2020 + id div 12 as int) year", "cast(id % 12 + 1 as int) month")
    schema = spark.createDataFrame([], "days int").schema

    def days(year, month):
        if (year, month) == (2021, 2):
            raise OSError("made-up failure for the test")
        return pd.DataFrame({"days": [pd.Period(year=year, month=month, freq="M").days_in_month]})

    got = fetch_by_key(months, ["year", "month"], days, schema, batch_size=2)
    assert got.rdd.glom().map(len).filter(lambda n: n > 0).count() > 1
    rows = {(r.year, r.month): (r.days, r.error) for r in got.collect()}
    assert len(rows) == 48 and rows[2020, 2] == (29, None)
    assert rows[2021, 2] == (None, "OSError: made-up failure for the test")
