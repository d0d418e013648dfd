"""Order audit golden cases: every row of a multi-row update is evaluated."""

import datetime as dt
from decimal import Decimal

from tallyframe.plans.audit import alerts, audit_rows, change_pairs, changed_columns
from tests.conftest import make_table

CASES = [  # type, stage before and after, total before and after, audit rows, alerts
    ("reg", "completed", "shippaper", "100", "100", 2, 1),
    ("reg", "invoice", "invoice", "100", "100.11", 2, 0),
    ("reg", "invoice", "invoice", "100.10", "100.20", 0, 0),
    ("credit", "completed", "completed", "100", "0", 0, 0),
    ("credit", "completed", "completed", "0", "100", 2, 0),
    ("return", "invoice", "shippaper", "100", "150", 4, 1),
    ("quote", "completed", "shippaper", "100", "150", 2, 1),
    ("reg", "pending", "completed", "100", "150", 0, 0),
    ("reg", "completed", "completed", None, "150", 0, 0),
]


def images(spark, cases, stmt=1):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    rows = []
    for i, (kind, s0, s1, t0, t1, _, _) in enumerate(cases):
        number = Decimal(1000 + i)
        for image, stage, total in (("deleted", s0, t0), ("inserted", s1, t1)):
            rows.append({"stmt_id": stmt, "image": image, "commit_ts": ts, "captured_at": ts,
                         "order_number": number, "order_type_code": kind, "stage": stage,
                         "total_charges": Decimal(total) if total is not None else None})
    return make_table(spark, "order_images", rows)


def test_each_case(spark):
    for case in CASES:
        pairs = change_pairs(images(spark, [case]))
        assert audit_rows(pairs).count() == case[5], case
        assert alerts(pairs).count() == case[6], case


def test_all_cases_in_one_statement(spark):
    pairs = change_pairs(images(spark, CASES))
    assert audit_rows(pairs).count() == 12
    assert alerts(pairs).count() == 3


def test_both_rules_label_rule_and_image(spark):
    pairs = change_pairs(images(spark, [CASES[5]]))
    got = sorted((r.rule, r.image, r.stage) for r in audit_rows(pairs).collect())
    assert got == [("amount", "after", "shippaper"), ("amount", "before", "invoice"),
                   ("stage", "after", "shippaper"), ("stage", "before", "invoice")]


def test_codes_ignore_case_and_trailing_spaces(spark):
    pairs = change_pairs(images(spark, [("REG ", "Completed", "Shippaper ", "1", "1", 0, 0)]))
    assert alerts(pairs).count() == 1


def test_copies_and_unpaired_rows(spark):
    df = images(spark, [CASES[0]])
    insert_only = make_table(spark, "order_images", [
        {"stmt_id": 2, "image": "inserted", "commit_ts": dt.datetime(2024, 1, 1),
         "captured_at": dt.datetime(2024, 1, 1), "order_number": Decimal(5),
         "stage": "shippaper"}])
    pairs = change_pairs(df.unionByName(df).unionByName(insert_only))
    assert pairs.count() == 1
    assert audit_rows(pairs).count() == 2


def test_alert_message(spark):
    df = make_table(spark, "order_images", [
        {"stmt_id": 1, "image": image, "commit_ts": dt.datetime(2024, 1, 1),
         "captured_at": dt.datetime(2024, 1, 1), "order_number": Decimal("103311"),
         "stage": stage} for image, stage in (("deleted", "invoice"), ("inserted", "shippaper"))])
    alert = alerts(change_pairs(df)).first()
    assert (alert.subject, alert.message) == ("Merged order happens (stage)",
                                              "for order 103311.00")


def test_changed_columns_in_table_order(spark):
    pairs = change_pairs(images(spark, [CASES[5]]))
    assert changed_columns(pairs).first().changed == ["stage", "total_charges"]
