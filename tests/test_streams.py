"""Streaming audit: a pair whose second image arrives several micro-batches
later is still found, exactly once; copies add nothing.  Order values are
made up for the test."""

import datetime as dt
import tempfile
from decimal import Decimal

from tallyframe.streaming.audit_stream import stream_audit
from tests.conftest import make_table


def image(stmt, number, kind, stage, captured):
    return {"stmt_id": stmt, "image": kind, "commit_ts": dt.datetime(2024, 1, 1),
            "captured_at": captured, "order_number": Decimal(number), "stage": stage,
            "order_type_code": "reg", "total_charges": Decimal("10")}


def test_late_partner_pairs_once(spark):
    work = tempfile.mkdtemp(prefix="audit-late-")
    day = lambda d: dt.datetime(2024, 1, d)
    arrivals = [
        [image(1, 100, "deleted", "completed", day(1))],
        [image(2, 200, "deleted", "invoice", day(10)), image(2, 200, "inserted", "shippaper", day(10))],
        [image(3, 300, "deleted", "pending", day(20))],
        [image(1, 100, "inserted", "shippaper", dt.datetime(2024, 3, 18))],  # 77 days after its partner
        [image(1, 100, "inserted", "shippaper", day(28)), image(2, 200, "deleted", "invoice", day(10))],
    ]
    for rows in arrivals:
        make_table(spark, "order_images", rows).coalesce(1).write.mode("append").parquet(f"{work}/src")
    stream_audit(spark, f"{work}/src", f"{work}/out", f"{work}/ckpt").awaitTermination()
    audit = spark.read.parquet(f"{work}/out/audit")
    got = sorted((r.stmt_id, r.rule, r.image) for r in audit.collect())
    assert got == [(1, "stage", "after"), (1, "stage", "before"),
                   (2, "stage", "after"), (2, "stage", "before")]
    assert spark.read.parquet(f"{work}/out/alerts").count() == 2
