"""Workbook conversion: decoding, cleaning, errors and a CSV round trip.

Workbooks, object keys and notification bodies here are made up for the tests.
"""

import datetime as dt
import glob
import json
import os
import tempfile
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.workbooks import (MISSING_TOKENS, REPORT_COLUMNS, Conversion, _conversion, csv_output_collisions, encounter_totals,
                                        month_number, published_csv_records, workbook_sheet_rows, workbooks_to_csv, write_conversion,
                                        written_collisions)
from tallyframe.sources.files import object_events
from tallyframe.sources.workbook import decode_workbook, read_sheets
from tests.conftest import make_table
from tests.workbook_files import xlsx

HEADERS = ["ID", "Org Name", "Calendar Month", "Calendar Year", "Count of Unique",
           "Total Number of Encounters", "Total Appointments Recorded"]


def events_for(spark, keys, bucket="b"):
    bodies = [json.dumps({"Records": [{"eventTime": "2024-01-02T03:04:05.678Z",
                                       "eventName": "ObjectCreated:Put",
                                       "s3": {"bucket": {"name": bucket},
                                              "object": {"key": quote_plus(k, safe="/")}}}]})
              for k in keys]
    bodies += ["{}", '{"Records": []}', '{"Records": [{"s3": ', "not json"]
    rows = [{"message_id": f"m{i}", "received_at": dt.datetime(2024, 1, 2), "body": b}
            for i, b in enumerate(bodies)]
    return make_table(spark, "workbook_events", rows + rows[:1])


def files_for(spark, contents, bucket="b"):
    rows = [{"object_key": k, "bucket": bucket, "size": len(v), "content": v,
             "modified_at": dt.datetime(2024, 1, 1)} for k, v in contents.items()]
    return make_table(spark, "workbook_files", rows).select("object_key", "bucket", "content")


def test_row_numbers_keep_gaps_for_dropped_rows(spark):
    book = xlsx({"AutoPopulate": [HEADERS, [10, "A"], [None, "B"], [30, "C"]]})
    conv = Conversion(events_for(spark, ["in/x/r.xlsx"]), files_for(spark, {"in/x/r.xlsx": book}))
    rows = conv.rows().orderBy("row_number").collect()
    assert [(r.row_number, r.ID, r.Name) for r in rows] == [(0, 10, "A"), (2, 30, "C")]
    assert rows[0].output_key == "output/x/r.csv"


def test_padded_headers_tokens_and_whole_numbers(spark):
    head = [" ID ", "Org Name ", "Calendar Month", "Calendar Year", "Count of Unique", "Extra"]
    book = xlsx({"Cover": [["x"]], "AutoPopulate": [
        None, head, ["N/A", "skip"], [7, 'Acme, "Inc"', 3.0, 2024, 2.5, "e"],
        [8, "Café\nNord", "March", "n/a", 12.0, None]]}, shared=True)
    conv = Conversion(events_for(spark, ["in/x/p.xlsx"]), files_for(spark, {"in/x/p.xlsx": book}))
    rows = conv.rows().orderBy("row_number").collect()
    assert [(r.row_number, r.ID, r.Name, r.Month, r.Year, r.Count, r.Encounters) for r in rows] == [
        (1, 7, 'Acme, "Inc"', "3", 2024, None, None),
        (2, 8, "Café\nNord", "March", None, 12, None)]


def test_errors_in_order(spark):
    good = xlsx({"AutoPopulate": [HEADERS, [1, "A"]]})
    files = {
        "in/x/corrupt.xlsx": b"PK\x03\x04 truncated",
        "in/x/other.xlsx": xlsx({"Sheet1": [HEADERS]}),
        "in/x/dup.xlsx": xlsx({"AutoPopulate": [["ID", "ID ", "Org Name"], [1, 2, "A"]]}),
        "in/x/noid.xlsx": xlsx({"AutoPopulate": [["Org Name"], ["A"]]}),
        "in/x/good.xlsx": good,
        "in/x/empty.xlsx": xlsx({"AutoPopulate": [HEADERS]}),
    }
    keys = list(files) + ["in/x/gone.xlsx", "output/x/good.csv"]
    conv = Conversion(events_for(spark, keys), files_for(spark, files))
    errors = {r.object_key: r.reason for r in conv.errors.collect()}
    assert errors == {"in/x/corrupt.xlsx": "not_a_workbook", "in/x/other.xlsx": "missing_sheet",
                      "in/x/dup.xlsx": "duplicate_headers", "in/x/noid.xlsx": "missing_id_column",
                      "in/x/gone.xlsx": "missing_object"}
    converted = {r.object_key for r in conv.converted.collect()}
    assert converted == {"in/x/good.xlsx", "in/x/empty.xlsx"}


def test_decoder_reads_sparse_cells_and_shared_strings():
    book = xlsx({"AutoPopulate": [["ID", "Org Name", "Note"], [1, None, "x"], None,
                                  [None, None, None], [3, "B"]]}, shared=True)
    status, headers, rows = decode_workbook(book, "AutoPopulate")
    assert status is None and headers == ["ID", "Org Name", "Note"]
    assert rows == [(0, ["ID", "Note"], ["1", "x"]), (3, ["ID", "Org Name"], ["3", "B"])]
    assert decode_workbook(b"not a zip", "AutoPopulate")[0] == "not_a_workbook"


def test_events_decode_keys_and_count_messages_once(spark):
    ev = object_events(events_for(spark, ["in/Q1 report(2).xlsx"]))
    rows = ev.collect()
    assert [(r.bucket, r.object_key, r.file_name, r.record_index) for r in rows] == [
        ("b", "in/Q1 report(2).xlsx", "Q1 report(2).xlsx", 0)]
    assert rows[0].event_time == dt.datetime(2024, 1, 2, 3, 4, 5, 678000)


def test_csv_round_trip(spark):
    head = HEADERS + ["Extra, col"]
    book = xlsx({"AutoPopulate": [head, [1, 'Acme, "Inc"', "May", 2024, 1, 2, 3, "z"],
                                  [None, "gone"], [4, "", "June", 2023, None, None, None, None]]})
    conv = Conversion(events_for(spark, ["in/s/a.xlsx"]), files_for(spark, {"in/s/a.xlsx": book}))
    dest = tempfile.mkdtemp(prefix="csv-out-")
    write_conversion(conv, dest)
    files = glob.glob(os.path.join(dest, "output", "s", "*"))
    assert files == [os.path.join(dest, "output", "s", "a.csv")]
    text = open(files[0], encoding="utf-8").read().splitlines()
    assert text == ['row_number,ID,Name,Month,Year,Count,Encounters,Appointments,"Extra, col"',
                    '0,1,"Acme, ""Inc""",May,2024,1,2,3,z',
                    "2,4,,June,2023,,,,"]
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(files[0])
    assert back.count() == 2
    results = spark.read.json(os.path.join(dest, "results")).collect()
    assert [json.loads(r.body) for r in results] == ["uploaded csv file location - output/s/a.csv"]


def test_objects_read_by_path_inside_the_task(spark):
    folder = tempfile.mkdtemp(prefix="objects-")
    local = os.path.join(folder, "r.xlsx")
    with open(local, "wb") as handle:
        handle.write(xlsx({"AutoPopulate": [HEADERS, [10, "A"], [30, "C"]]}))
    files = spark.createDataFrame(
        [("in/x/r.xlsx", "b", local), ("in/x/u.xlsx", "b", "file://" + local),
         ("in/x/gone.xlsx", "b", os.path.join(folder, "gone.xlsx"))],
        "object_key string, bucket string, path string")
    conv = Conversion(events_for(spark, ["in/x/r.xlsx", "in/x/u.xlsx", "in/x/gone.xlsx"]), files)
    assert sorted((r.object_key, r.ID) for r in conv.rows().collect()) == [
        ("in/x/r.xlsx", 10), ("in/x/r.xlsx", 30), ("in/x/u.xlsx", 10), ("in/x/u.xlsx", 30)]
    assert {r.object_key: r.reason for r in conv.errors.collect()} == {
        "in/x/gone.xlsx": "missing_object"}


def test_workbooks_stored_together_are_decoded_by_many_tasks(spark):
    sheet = xlsx({"AutoPopulate": [["ID"], [1], [2]]})
    stored = files_for(spark, {f"in/{i}.xlsx": sheet for i in range(40)}).coalesce(1)
    rows = read_sheets(stored).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.object_key, r.row_number) for r in rows if r.row_number is not None) == sorted((f"in/{i}.xlsx", n) for i in range(40) for n in (0, 1))
    assert len({r.task for r in rows}) >= spark.sparkContext.defaultParallelism


def damaged(content: bytes) -> bytes:
    """The workbook compressed, with bytes of its sheet overwritten (deliberately corrupted for the test)."""
    import io
    import zipfile

    source, buffer = zipfile.ZipFile(io.BytesIO(content)), io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for name in source.namelist():
            z.writestr(name, source.read(name))
    data = bytearray(buffer.getvalue())
    info = zipfile.ZipFile(io.BytesIO(bytes(data))).getinfo("xl/worksheets/sheet1.xml")
    start = info.header_offset + 30 + len(info.filename)
    data[start:start + info.compress_size] = b"\xff" * info.compress_size
    return bytes(data)


def test_a_damaged_workbook_stops_no_other(spark):
    good = xlsx({"AutoPopulate": [HEADERS, [1, "A", "May", 2024, "2.99999999999999", 3, "4.0"]]})
    contents = {"in/s/bad.xlsx": damaged(good), "in/s/good.xlsx": good}
    found = Conversion(events_for(spark, contents), files_for(spark, contents))
    assert [(r.object_key, r.reason) for r in found.errors.collect()] == [("in/s/bad.xlsx", "not_a_workbook")]
    row = found.rows().first()
    assert (row.ID, row.Count, row.Encounters, row.Appointments) == (1, None, 3, 4)


def test_a_row_under_unnamed_columns_is_kept_without_cells():
    status, _, rows = decode_workbook(xlsx({"S": [["ID"], [1], [None, "stray"]]}), "S")
    assert status is None and rows == [(0, ["ID"], ["1"]), (1, [], [])]


def test_the_first_of_workbooks_with_one_output_key_keeps_its_csv(spark):
    dest = tempfile.mkdtemp(prefix="csv-own-")
    book = {k: xlsx({"AutoPopulate": [["ID", k], [n, "x"]]}) for n, k in enumerate("abc")}
    first = {"two/r.xlsx": book["b"], "one/r.xlsx": book["a"], "one/empty.xlsx": xlsx({"AutoPopulate": [["ID", " "]]}), "one/../../x.xlsx": book["a"]}
    later = {"three/r.xlsx": book["c"]}
    for batch, contents in [("0", first), ("1", later), ("1", later)]:
        write_conversion(Conversion(events_for(spark, contents), files_for(spark, contents)), dest, batch)
    head = "row_number,ID,Name,Month,Year,Count,Encounters,Appointments"
    texts = {os.path.relpath(f, dest): open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(dest, "output", "**"), recursive=True, include_hidden=True) if os.path.isfile(f) and not f.endswith(".crc")}
    assert texts == {"output/empty.csv": f"{head}\n", "output/r.csv": f"{head},a\n0,0,,,,,,,x\n"}
    collisions = [(r.output_key, r.object_keys) for r in written_collisions(spark, dest).collect()]
    assert collisions == [("output/r.csv", ["one/r.xlsx", "three/r.xlsx", "two/r.xlsx"])]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_published_records_equal_the_converted_rows(spark, folder, request):
    base = request.getfixturevalue(folder)
    rows, extras, sheets = {}, {}, {}
    taken = {r.output_key for r in csv_output_collisions(spark, base).collect()}
    known = {name for column in REPORT_COLUMNS for name in column[:2]} | {""}
    conversion = _conversion(spark, base)
    for r in conversion.converted.collect():
        extras[r.object_key] = [h for h in r.headers if h not in known]
        rows.setdefault(r.object_key, [])
    for r in workbook_sheet_rows(spark, base).collect():
        sheets[r.object_key, r.row_number] = r.cells
    for r in workbooks_to_csv(spark, base).collect():
        rows[r.object_key].append(r)
    expected = {}
    for key, own in rows.items():
        path = "output/" + key.split("/", 1)[1][:-5] + ".csv"
        text = lambda x: "" if x is None or x in MISSING_TOKENS else str(x)
        if path not in taken:
            expected[path, 0] = ["row_number", *[c for c, _, _ in REPORT_COLUMNS], *extras[key]]
            for n, r in enumerate(sorted(own, key=lambda r: r.row_number), 1):
                expected[path, n] = [text(r[c]) for c in expected[path, 0][:8]] + [text(sheets[key, r.row_number].get(h)) for h in extras[key]]
    assert {(r.output_key, r.record): r.fields for r in published_csv_records(spark, base).collect()} == expected


def test_long_sheets_come_in_pieces_and_damage_leaves_none(monkeypatch):
    from tallyframe.sources import workbook

    monkeypatch.setattr(workbook, "PIECE", 10)
    book = xlsx({"S": [["ID"], *[[i] for i in range(35)]]})
    pieces = list(workbook.sheet_pieces(book, "S"))
    assert [len(rows) for *_, rows in pieces] == [10, 10, 10, 5]
    assert [row for *_, rows in pieces for row in rows] == [(i, ["ID"], [str(i)]) for i in range(35)]
    assert list(workbook.sheet_pieces(damaged(book), "S")) == [("not_a_workbook", None, [])]


def test_the_stream_counts_messages_and_then_objects_once(spark):
    from tallyframe.streaming.workbook_stream import read_rows, stream_workbooks

    work = tempfile.mkdtemp(prefix="redelivered-")
    contents = {f"in/{name}.xlsx": xlsx({"AutoPopulate": [["ID"], [n]]}) for n, name in enumerate("abcde")}

    def told(message, day, *names):
        records = [{"s3": {"bucket": {"name": "b"}, "object": {"key": f"in/{name}.xlsx"}}} for name in names]
        return {"message_id": message, "received_at": dt.datetime(2024, 1, day), "body": json.dumps({"Records": records})}

    # made-up deliveries: m1 comes again with other objects, m2 first without any, two at one time
    arrivals = [[told("m1", 1, "a"), told("m2", 1), told("m3", 2, "c"), told("m3", 2, "b")],
                [told("m1", 3, "d"), told("m2", 3, "e"), told("m4", 4, "a")]]
    for rows in arrivals:
        make_table(spark, "workbook_events", rows).coalesce(1).write.mode("append").parquet(f"{work}/src")
    files = files_for(spark, contents)
    stream_workbooks(spark, f"{work}/src", lambda: files, f"{work}/out", f"{work}/ckpt", state_partitions=2).awaitTermination()
    batch = Conversion(make_table(spark, "workbook_events", sum(arrivals, [])), files).rows()
    got = sorted(r.object_key for r in read_rows(spark, f"{work}/out").collect())
    assert got == ["in/a.xlsx", "in/b.xlsx", "in/e.xlsx"] == sorted(r.object_key for r in batch.collect())


def test_the_stream_finds_workbooks_uploaded_after_its_start(spark):
    from tallyframe.streaming.workbook_stream import read_rows, stream_workbooks

    work, contents, batches = tempfile.mkdtemp(prefix="late-upload-"), {}, []
    for name in ("a", "b"):
        events_for(spark, [f"in/{name}.xlsx"]).withColumn("message_id", F.concat("message_id", F.lit(name))).coalesce(1).write.mode("append").parquet(f"{work}/src")

    def stored():
        batches.append(1)  # every batch finds one more workbook
        for name in ("a", "b")[:len(batches)]:
            contents[f"in/{name}.xlsx"] = xlsx({"AutoPopulate": [["ID"], [1]]})
        return files_for(spark, contents)

    stream_workbooks(spark, f"{work}/src", stored, f"{work}/out", f"{work}/ckpt", state_partitions=2).awaitTermination()
    assert sorted(r.object_key for r in read_rows(spark, f"{work}/out").collect()) == ["in/a.xlsx", "in/b.xlsx"]


def test_encounter_totals_read_months_by_name_and_number(spark):
    months = spark.createDataFrame([(" march",), ("3",), ("MAY ",), ("13",), ("Mar",), (None,)], "m string")
    assert [r[0] for r in months.select(month_number(months.m)).collect()] == [3, 3, 5, None, None, None]


def test_encounter_totals_cover_every_converted_row(spark, sf001):
    totals = encounter_totals(spark, sf001).collect()
    rows = workbooks_to_csv(spark, sf001).collect()
    assert sum(r["rows"] for r in totals) == len(rows)
    assert sum(r.encounters or 0 for r in totals) == sum(r.Encounters or 0 for r in rows)
