"""The rows inside landed data files, as one typed table.

Files are plain, gzip-compressed or a zip archive of one file. Each is UTF-8 text in
lines; the first names its columns, in any order and not always all of them. Tasks
unpack files and hand on their lines, a few thousand at a time; columns are mapped by
name and typed with Spark expressions. A file that can't be read gives no rows and a
reason, a line with more or fewer fields than the header is set aside, and neither stops
anything else.
"""

from __future__ import annotations

import codecs
import gzip
import io
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.ingest import DEFAULT_AS_OF, LOOKBACK_DAYS, landed_files, name_fields
from tallyframe.sources.sinks import write_once

SEPARATOR = "|"
#: Columns of a data file and their types.
FEED_COLUMNS = {"symbol": "string", "value": "bigint", "volume": "bigint", "session": "string"}
#: Lines of a file handed on at a time.
PIECE = 5000

LINES = "path string, file_name string, reason string, header array<string>, line_number long, line string"


def unpacked(name: str, content: bytes) -> BinaryIO:
    """A stream of the text inside a file; its name tells how it is packed."""
    held = io.BytesIO(content)
    if not content:
        return held
    if name.endswith(".gz"):
        return gzip.GzipFile(fileobj=held)
    if name.endswith(".zip"):
        archive = zipfile.ZipFile(held)
        files = [entry for entry in archive.infolist() if not entry.is_dir()]
        if len(files) != 1:
            raise ValueError(f"the archive holds {len(files)} files, not one")
        return archive.open(files[0])
    return held


def unreadable_reason(name: str, content: bytes) -> str | None:
    """Why a file can't be read to its end as UTF-8 text, or None if it can."""
    try:
        with unpacked(name, content) as stream:
            decoder = codecs.getincrementaldecoder("utf-8")()
            while data := stream.read(1 << 20):
                decoder.decode(data)
            decoder.decode(b"", final=True)
    except (OSError, EOFError, ValueError, RuntimeError, NotImplementedError, zlib.error, zipfile.BadZipFile) as error:
        return f"{type(error).__name__}: {error}"
    return None


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("file_name", pa.string()), ("reason", pa.string()), ("header", pa.list_(pa.string())),
                        ("line_number", pa.int64()), ("line", pa.string())])
    for batch in batches:
        for path, name, value in zip(*(batch[c] for c in ("path", "file_name", "content"))):
            path, name, content = path.as_py(), name.as_py(), value.as_py() or b""
            if reason := unreadable_reason(name, content):
                yield pa.RecordBatch.from_pylist([{"path": path, "file_name": name, "reason": reason}], schema)
                continue
            with io.TextIOWrapper(unpacked(name, content), "utf-8", newline="\n") as text:
                rows = (line.removesuffix("\n") for line in text)
                header = next(rows, "").split(SEPARATOR)
                for some in batched(((n, line) for n, line in enumerate(rows, 1) if line), PIECE):
                    yield pa.RecordBatch.from_pylist([{"path": path, "file_name": name, "header": header, "line_number": n, "line": line}
                                                      for n, line in some], schema)


def feed_lines(files: DataFrame) -> DataFrame:
    """The lines of ``files`` (``path``, ``file_name``, ``content``) below their headers.

    One row per line that isn't empty, with its file's ``header``, its ``fields`` and
    ``line_number`` (1 below the header; every line counts), or one row with a ``reason``
    per file that can't be read. Empty files give no rows.
    """
    lines = files.select("path", "file_name", "content").mapInArrow(_lines, LINES)
    return lines.withColumn("fields", F.split("line", "[" + SEPARATOR + "]", -1))


def _field(name: str, kind: str) -> Column:
    """A column's value in a line, null where the file lacks it, it is empty or isn't of its type."""
    text = F.nullif(F.get("fields", F.array_position("header", name).cast("int") - 1), F.lit(""))
    return (text if kind == "string" else F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(kind))).alias(name)


def records_of(lines: DataFrame) -> DataFrame:
    """The typed rows of :func:`feed_lines`, whatever columns each file has."""
    whole = lines.where(F.size("fields") == F.size("header"))
    return whole.select("path", "line_number", name_fields()[-1], *[_field(name, kind) for name, kind in FEED_COLUMNS.items()])


def load_feeds(files: DataFrame, dest: str, run_id: str) -> None:
    """Writes what landed ``files`` hold to three tables that grow by each run's rows.

    ``dest/records`` has the typed rows, ``dest/unreadable`` each file that can't be read
    with its reason, and ``dest/set_aside`` the lines whose number of fields differs from the
    header's. A run that stopped is completed by calling it again.
    """
    lines = feed_lines(files).persist()
    write_once(records_of(lines), f"{dest}/records/run_id={run_id}")
    write_once(lines.where("reason is not null").select("path", "file_name", "reason"), f"{dest}/unreadable/run_id={run_id}")
    write_once(lines.where(F.size("fields") != F.size("header")).select("path", "file_name", "line_number", "line"),
               f"{dest}/set_aside/run_id={run_id}")
    lines.unpersist()


def feed_records(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The rows inside the data files that an ingestion run lands."""
    return records_of(feed_lines(landed_files(spark, base, as_of, days)))


def unreadable_feeds(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Landed data files whose rows can't be read, with the reason."""
    return feed_lines(landed_files(spark, base, as_of, days)).where("reason is not null").select("path", "file_name", "reason")
