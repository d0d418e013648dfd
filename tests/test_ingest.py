"""Incremental ingestion golden cases and rerun behaviour."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.ingest import classify_files, done_stems, list_files, run_ingest
from tests.conftest import make_table

AS_OF = "2024-03-15"
NAMES = ["a_20240301.zip", "b_20240115.txt", "b_20240115.txt.gz", "c_20240114.txt",
         "d_20250101.txt", "e_20240305.txt", "notes.txt", "f_20241301.txt", "README",
         "_g_20240301.txt", ".h_20240301.txt"]


def staged(spark):
    rows = [{"path": f"staging/{n}", "file_name": n, "length": 0 if n.startswith("d") else 3,
             "modified_at": dt.datetime(2024, 3, 1), "content": b"" if n.startswith("d") else b"abc"}
            for n in NAMES]
    return make_table(spark, "staged_files", rows)


def ledger(spark):
    base = {"run_id": "r0", "process": "datapull", "phase": "RETRIEVE_TO_LOCAL",
            "level": "INFO", "event_ts": dt.datetime(2024, 3, 6)}
    rows = [dict(base, job_id=1, file_name="a_20240301.txt", status="SUCCESS",
                 source_file_date=dt.date(2024, 3, 1)),
            dict(base, job_id=2, file_name="e_20240305.txt", status="ERROR", level="ERROR",
                 source_file_date=dt.date(2024, 3, 5)),
            dict(base, job_id=3, file_name="b_20240115.txt", status="SUCCESS",
                 process="otherpull", source_file_date=dt.date(2024, 1, 15))]
    return make_table(spark, "ingest_ledger", rows)


def outcomes(spark, ledger_df):
    classified = classify_files(list_files(staged(spark)), done_stems(ledger_df, AS_OF, 60),
                                AS_OF, 60)
    return {r.file_name: r.outcome for r in classified.collect()}


def test_outcomes(spark):
    assert outcomes(spark, ledger(spark)) == {
        "a_20240301.zip": "known",
        "b_20240115.txt": "landed", "b_20240115.txt.gz": "landed",
        "d_20250101.txt": "landed", "e_20240305.txt": "landed",
        "notes.txt": "error", "f_20241301.txt": "error",
        "_g_20240301.txt": "landed",
    }


def test_run_lands_then_rerun_lands_nothing(spark):
    work = tempfile.mkdtemp(prefix="ingest-run-")
    first = run_ingest(spark, staged(spark), ledger(spark), f"{work}/landed", f"{work}/ledger",
                       AS_OF, 60, "run-1", "2024-03-15 06:00:00")
    assert first == {"landed": 5, "failed": 2, "nothing_to_do": False}
    landed = spark.read.parquet(f"{work}/landed")
    assert landed.count() == 5
    empty = landed.where(F.col("file_name") == "d_20250101.txt").first()
    assert (empty.year, empty.month, bytes(empty.content)) == (2025, 1, b"")
    events = spark.read.parquet(f"{work}/ledger")
    assert events.where("status = 'STARTED'").count() == 5
    assert events.where("status = 'ERROR'").where("message IS NOT NULL").count() == 2
    grown = ledger(spark).unionByName(events.drop("run_id").withColumn("run_id", F.lit("run-1"))
                                      .select(*ledger(spark).columns))
    assert "landed" not in set(outcomes(spark, grown).values())
    second = run_ingest(spark, staged(spark), grown, f"{work}/landed", f"{work}/ledger",
                        AS_OF, 60, "run-2", "2024-03-16 06:00:00")
    assert second["landed"] == 0 and second["nothing_to_do"]
    assert spark.read.parquet(f"{work}/landed").count() == 5


def test_rerun_of_the_same_run_does_not_repeat(spark):
    work = tempfile.mkdtemp(prefix="ingest-rerun-")
    args = (spark, staged(spark), ledger(spark), f"{work}/landed", f"{work}/ledger",
            AS_OF, 60, "run-1", "2024-03-15 06:00:00")
    run_ingest(*args)
    with pytest.raises(ValueError, match="finished"):
        run_ingest(*args)
    assert spark.read.parquet(f"{work}/landed").count() == 5
    assert spark.read.parquet(f"{work}/ledger").count() == 12


def test_month_spine_of_a_run(spark):
    from tallyframe.plans.ingest import month_spine_of_runs

    rows = [{"run_id": "r", "job_id": 1, "process": "datapull", "file_name": "f", "level": "INFO",
             "phase": "RETRIEVE_TO_LOCAL", "status": "STARTED",
             "event_ts": dt.datetime(2024, 3, 15, 6, 0)},
            {"run_id": "r", "job_id": 1, "process": "datapull", "file_name": "f", "level": "INFO",
             "phase": "RETRIEVE_TO_LOCAL", "status": "SUCCESS",
             "event_ts": dt.datetime(2024, 3, 16, 1, 0)}]
    got = month_spine_of_runs(make_table(spark, "ingest_ledger", rows), 60).orderBy("seq").collect()
    assert [(r.seq, r.year, r.month, r.month_name, str(r.first_day), str(r.last_day)) for r in got] == [
        (0, 2024, 3, "March", "2024-03-01", "2024-03-31"),
        (1, 2024, 2, "February", "2024-02-01", "2024-02-29"),
        (2, 2024, 1, "January", "2024-01-01", "2024-01-31")]
