"""The rows inside data files, restored landings and monthly pulls. Files are made up for the tests."""

import datetime as dt
import gzip
import io
import re
import tempfile
import zipfile

import pandas as pd
import pytest

from tallyframe.plans.feeds import feed_lines, feed_records, load_feeds, records_of
from tallyframe.plans.ingest import landed_files, pull_months, restore_landing
from tests.conftest import make_table, rows_of


def zipped(*texts):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        for i, text in enumerate(texts):
            archive.writestr(f"{i}.txt", text)
    return held.getvalue()


def plain(name, content):
    """The rows of one file, read at once."""
    data = gzip.decompress(content) if name.endswith(".gz") and content else content
    if name.endswith(".zip") and content:
        archive = zipfile.ZipFile(io.BytesIO(content))
        data = archive.read(archive.namelist()[0])
    header, *lines = data.decode("utf-8").split("\n")
    header = header.split("|")
    number = lambda x: int(x) if x and re.fullmatch("-?[0-9]+", x) else None
    for n, line in enumerate(lines, 1):
        if line and len(fields := line.split("|")) == len(header):
            row = dict(zip(header, fields))
            yield n, row.get("symbol") or None, number(row.get("value")), number(row.get("volume")), row.get("session") or None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rows_of_landed_files(spark, folder, request):
    base, expected = request.getfixturevalue(folder), []
    for r in landed_files(spark, base).collect():
        name = re.match(r"([^_.]+)_(.*?)_?[0-9]{8}", r.file_name)
        table = "_".join(name.groups()).lower() if name else None
        try:
            expected += [(r.path, n, table, *rest) for n, *rest in plain(r.file_name, bytes(r.content))]
        except (OSError, EOFError, ValueError, zipfile.BadZipFile):
            pass
    assert rows_of(feed_records(spark, base).collect()) == rows_of(expected) and expected


def test_every_kind_of_file(spark):
    text = "volume|symbol|value\n5|A|-7\n\n|B |1.5\nx|C\n|||\n6||9223372036854775808\r"
    files = {"M_d_20240301.txt": text.encode(), "M_d_20240302.txt.gz": gzip.compress(text.encode()), "M_d_20240303.zip": zipped(text),
             "M_d_20240304.zip": zipped("a", "b"), "M_d_20240305.txt.gz": gzip.compress(text.encode())[:-9], "M_d_20240306.txt": b"symbol\n\xff\nA",
             "M_d_20240307.zip": b"", "M_d_20240308.csv": b"", "M_d_20240309.zip": b"PK no archive", "M_d_20240310.txt": b"symbol"}
    rows = spark.createDataFrame([(f"/in/{name}", name, content) for name, content in files.items()], "path string, file_name string, content binary")
    got = rows_of(records_of(feed_lines(rows)).collect())
    lines = [(1, "m_d", "A", -7, 5, None), (3, "m_d", "B ", None, None, None), (6, "m_d", None, None, 6, None)]
    assert got == rows_of([(f"/in/{name}", *line) for name in list(files)[:3] for line in lines])
    dest = tempfile.mkdtemp(prefix="feeds-")
    for _ in range(2):
        load_feeds(rows, dest, "r1")
    assert spark.read.parquet(f"{dest}/records").count() == 9
    assert {r.file_name for r in spark.read.parquet(f"{dest}/unreadable").collect()} == {list(files)[i] for i in (3, 4, 5, 8)}
    assert [(r.line_number, r.line) for r in spark.read.parquet(f"{dest}/set_aside").where("path like '%01.txt'").orderBy("line_number").collect()] == [(4, "x|C"), (5, "|||")]


def test_a_lost_landing_table_is_rebuilt_once(spark):
    day = dt.datetime(2024, 3, 1)
    event = lambda name, status: {"run_id": "r", "job_id": 1, "process": "datapull", "file_name": name, "level": "INFO", "phase": "x", "status": status, "event_ts": day}
    names = ["M_d_20240301.txt", "M_d_20240302.txt", "M_d_20240303.txt", "M_d_20240304.txt"]
    ledger = make_table(spark, "ingest_ledger", [event(names[0], "SUCCESS"), event(names[0], "SUCCESS"), event(names[1], "SUCCESS"), event(names[2], "ERROR"), event(names[3], "SUCCESS")])
    staged = make_table(spark, "staged_files", [{"path": f"/in/{n}", "file_name": n, "length": 1, "modified_at": day, "content": b"x"} for n in names[:3]])
    work = tempfile.mkdtemp(prefix="restore-")
    assert restore_landing(spark, staged, ledger, f"{work}/landed", f"{work}/ledger", "a", day) == {"landed": 2, "gone": 1}
    after = ledger.unionByName(spark.read.parquet(f"{work}/ledger").select(ledger.columns))
    later = dt.datetime(2024, 3, 2)
    assert restore_landing(spark, staged, after, f"{work}/landed", f"{work}/ledger", "b", later) == {"landed": 0, "gone": 0}
    assert sorted(r.file_name for r in spark.read.parquet(f"{work}/landed").collect()) == names[:2]


def test_months_without_files_and_failed_months_keep_a_row(spark):
    def fetch(year, month):
        if month == 2:
            raise OSError("made-up failure for the test")
        return pd.DataFrame([{"path": f"/{year}/{month}/{i}", "file_name": str(i), "length": 1, "content": b"x"} for i in range(2 if month == 3 else 0)])

    got = sorted((r.year, r.month, r.path or "", bool(r.error)) for r in pull_months(spark, fetch, "2024-03-15", 60).collect())
    assert got == [(2024, 1, "", True), (2024, 2, "", True), (2024, 3, "/2024/3/0", False), (2024, 3, "/2024/3/1", False)]
