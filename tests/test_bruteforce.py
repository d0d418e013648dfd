"""Queries without check SQL, checked against plain-Python versions over
the same tables, and ledger events checked by their laws."""

import decimal
import json
import os
import re
from urllib.parse import unquote_plus

import pyarrow.parquet as pq

from tallyframe.plans import ingest, workbooks
from tallyframe.sources.workbook import decode_workbook
from tests.conftest import rows_of

RENAMES = {"Org Name": "Name", "Calendar Month": "Month", "Calendar Year": "Year",
           "Count of Unique": "Count", "Total Number of Encounters": "Encounters",
           "Total Appointments Recorded": "Appointments"}
TOKENS = {"", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan"}


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def announced(base):
    seen, out = set(), set()
    for event in sorted(table(base, "workbook_events"), key=lambda e: e["received_at"]):
        if event["message_id"] in seen:
            continue
        seen.add(event["message_id"])
        try:
            records = json.loads(event["body"]).get("Records") or []
        except (ValueError, AttributeError):
            continue
        for record in records:
            key = record.get("s3", {}).get("object", {}).get("key")
            bucket = record.get("s3", {}).get("bucket", {}).get("name")
            if key is None:
                continue
            try:
                key = unquote_plus(key, errors="strict")
            except UnicodeDecodeError:
                key = key.replace("+", " ")
            if key.endswith(".xlsx"):
                out.add((bucket, key))
    return out


def whole(text, bits):
    try:
        value = decimal.Decimal(text.strip())
    except (decimal.InvalidOperation, AttributeError):
        return None
    if not value.is_finite() or value != value.to_integral_value():
        return None
    number = int(value)
    return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


def python_conversion(base):
    files = {(f["bucket"], f["object_key"]): f["content"] for f in table(base, "workbook_files")}
    rows, errors = [], {}
    for bucket, key in announced(base):
        if (bucket, key) not in files:
            errors[(bucket, key)] = "missing_object"
            continue
        status, headers, data = decode_workbook(files[(bucket, key)], "AutoPopulate")
        if status:
            errors[(bucket, key)] = status
            continue
        if "ID" not in headers:
            errors[(bucket, key)] = "missing_id_column"
            continue
        out_key = "output/" + re.sub(r"\.xlsx$", ".csv", key.split("/", 1)[-1])
        for number, names, values in data:
            cells = {RENAMES.get(n, n): (None if v in TOKENS else v) for n, v in zip(names, values)}
            if cells.get("ID") is None:
                continue
            text = {c: cells.get(c) for c in ("Name", "Month")}
            text = {c: re.sub(r"^(-?[0-9]+)\.0+$", r"\1", v) if v is not None else None
                    for c, v in text.items()}
            rows.append((key, out_key, number, whole(cells["ID"], 64), text["Name"], text["Month"],
                         whole(cells.get("Year"), 32), whole(cells.get("Count"), 64),
                         whole(cells.get("Encounters"), 64), whole(cells.get("Appointments"), 64)))
    return rows, errors


def test_workbooks_match_plain_python(spark, sf001):
    expected_rows, expected_errors = python_conversion(sf001)
    got = rows_of(workbooks.workbooks_to_csv(spark, sf001).collect())
    assert got == rows_of(expected_rows)
    errors = {(r.bucket, r.object_key): r.reason
              for r in workbooks.workbook_errors(spark, sf001).collect()}
    assert errors == expected_errors


def test_workbooks_match_plain_python_on_odd_rows(spark, odd):
    expected_rows, expected_errors = python_conversion(odd)
    assert rows_of(workbooks.workbooks_to_csv(spark, odd).collect()) == rows_of(expected_rows)


def test_preview_results_and_collisions_follow_the_rows(spark, sf001):
    rows = workbooks.workbooks_to_csv(spark, sf001).collect()
    preview = workbooks.sheet_preview(spark, sf001).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.object_key, []).append(r)
    expected = [r for rs in by_key.values() for r in sorted(rs, key=lambda r: r.row_number)[:5]]
    assert rows_of(preview) == rows_of(expected)
    results = workbooks.conversion_results(spark, sf001).collect()
    assert all(r.body == json.dumps(f"uploaded csv file location - {r.output_key}")
               for r in results)
    outputs = {}
    for r in results:
        outputs.setdefault(r.output_key, set()).add(r.object_key)
    collisions = {r.output_key: r.object_keys
                  for r in workbooks.csv_output_collisions(spark, sf001).collect()}
    assert collisions == {k: sorted(v) for k, v in outputs.items() if len(v) > 1}


def test_sheet_rows_are_every_stored_workbook(spark, sf001):
    expected = []
    for f in table(sf001, "workbook_files"):
        status, _, data = decode_workbook(f["content"], "AutoPopulate")
        if status is None:
            expected += [(f["object_key"], n, tuple(sorted(zip(k, v)))) for n, k, v in data]
    got = [(r.object_key, r.row_number, tuple(sorted(r.cells.items())))
           for r in workbooks.workbook_sheet_rows(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_ledger_events_laws(spark, sf001):
    outcomes = {r.path: r.outcome for r in ingest.incremental_ingest(spark, sf001).collect()}
    events = ingest.ingest_ledger_events(spark, sf001).collect()
    landed = sum(o == "landed" for o in outcomes.values())
    failed = sum(o == "error" for o in outcomes.values())
    assert len(events) == 2 * landed + failed
    jobs = {}
    for e in events:
        jobs.setdefault(e.file_name, set()).add(e.job_id)
        assert (e.run_id, e.process, e.phase) == ("datapull-20240315", "datapull",
                                                 "RETRIEVE_TO_LOCAL")
        if e.status == "ERROR":
            assert e.level == "ERROR" and e.message and e.source_file_date is None
        else:
            assert e.level == "INFO" and e.source_file_date is not None
    assert all(len(j) == 1 for j in jobs.values())
    assert len({next(iter(j)) for j in jobs.values()}) == len(jobs)
    started = {e.file_name: e.event_ts for e in events if e.status == "STARTED"}
    assert all(e.event_ts >= started[e.file_name] for e in events if e.status == "SUCCESS")


def test_filename_fields(spark, sf001):
    got = {r.file_name: r for r in ingest.filename_fields(spark, sf001).collect()}
    r = got["XAAA_tradevol_20240326.csv"]
    assert (r.market_desc, r.dataset_id, r.source, r.tablename, str(r.source_file_date)) == \
        ("XAAA", "tradevol", "csv", "xaaa_tradevol", "2024-03-26")
    assert got["XAAA_notes.txt"].source_file_date is None


def test_conversion_summary_by_folder(spark, sf001):
    rows, errors = python_conversion(sf001)
    expected = {}
    for bucket, key in announced(sf001):
        folder = key.rsplit("/", 1)[0] if "/" in key else ""
        entry = expected.setdefault((bucket, folder), [0, 0, 0, 0])
        entry[0] += 1
        entry[2 if (bucket, key) in errors else 1] += 1
        entry[3] += sum(1 for r in rows if r[0] == key)
    got = {(r.bucket, r.folder): [r.announced, r.converted, r.failed, r.rows]
           for r in workbooks.conversion_summary_by_folder(spark, sf001).collect()}
    assert got == expected
