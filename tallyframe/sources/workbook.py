"""Decode one named sheet of many ``.xlsx`` workbooks on the executors.

Spark has no spreadsheet source, so each workbook is decoded by one task
with the standard library: a workbook is a zip of XML parts; the workbook
part names the sheets, its relationships locate the sheet part, and cell
text comes from the shared-string table, inline strings or the written
value.  Work is spread across files: a task holds a workbook as stored, its shared
strings and a few thousand rows at a time.  Arrow hands the files to the decoder in
batches capped by ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by
default), so a task never holds more than one batch of file bytes.

The decoder emits one row per file (its status and header names) and one
row per non-empty data row (its position, the file's header names and its
cells as parallel key and value arrays), so later steps need no join back
to the file rows.  Bad files become a status, never an exception.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.files import read_object

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

OK = None
MISSING_OBJECT = "missing_object"
NOT_A_WORKBOOK = "not_a_workbook"
MISSING_SHEET = "missing_sheet"
DUPLICATE_HEADERS = "duplicate_headers"

DECODED_SCHEMA = ("object_key string, bucket string, status string, headers array<string>, "
                  "row_number bigint, keys array<string>, vals array<string>")

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]*)$")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def column_index(ref: str) -> int | None:
    """Zero-based column of a cell reference such as ``AB12``."""
    m = _CELL_REF.match(ref or "")
    if not m:
        return None
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(element) -> str:
    """Concatenated ``<t>`` text of a string item, skipping phonetic runs."""
    parts = []
    for child in element:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            parts.extend(t.text or "" for t in child.iter(_q("t")))
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in z.namelist():
        return []
    strings = []
    for _, element in ElementTree.iterparse(z.open(path), events=("end",)):
        if element.tag == _q("si"):
            strings.append(_text_of(element))
            element.clear()
    return strings


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    """Zip path of the sheet called exactly ``sheet``; None when absent."""
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    for item in workbook.iter(_q("sheet")):
        if item.get("name") == sheet:
            rel_id = item.get(f"{{{REL_NS}}}id")
            break
    if rel_id is None:
        return None
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target", "")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


def _related_part(z: zipfile.ZipFile, kind: str) -> str | None:
    try:
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    except KeyError:
        return None
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Type", "").endswith("/" + kind):
            target = rel.get("Target", "")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    return "xl/sharedStrings.xml" if kind == "sharedStrings" else None


def _cell_text(cell, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find(_q("is"))
        return _text_of(inline) if inline is not None else None
    value = cell.find(_q("v"))
    if value is None or value.text is None:
        return None
    if kind == "s":
        index = int(value.text)
        return strings[index] if 0 <= index < len(strings) else None
    if kind == "b":
        return "TRUE" if value.text.strip() == "1" else "FALSE"
    return value.text


def sheet_rows(z: zipfile.ZipFile, part: str, strings: list[str]
               ) -> Iterator[tuple[int, dict[int, str]]]:
    """``(sheet row number, {column: text})`` of every row with a value."""
    counter, rows = 0, None
    for event, element in ElementTree.iterparse(z.open(part), events=("start", "end")):
        if event == "start":
            rows = element if element.tag == _q("sheetData") else rows
            continue
        if element.tag != _q("row"):
            continue
        counter = int(element.get("r") or counter + 1)
        cells: dict[int, str] = {}
        position = -1
        for cell in element.iter(_q("c")):
            index = column_index(cell.get("r", ""))
            position = index if index is not None else position + 1
            text = _cell_text(cell, strings)
            if text is not None:
                cells[position] = text
        if rows is not None:
            rows.clear()  # else the rows read so far would pile up in it
        if cells:
            yield counter, cells


# Broken compressed data, encrypted parts, unknown compression, oversized archives.
DAMAGED = (zlib.error, RuntimeError, NotImplementedError, zipfile.LargeZipFile)


#: Rows of a sheet held at a time.
PIECE = 5000


def _named_rows(z: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator:
    """The header names in column order, then ``(row_number, keys, values)`` of each row below them."""
    rows = iter(sheet_rows(z, part, strings))
    header_row, header_cells = next(rows, (0, {}))
    names = {col: text.strip() for col, text in header_cells.items()}
    yield [names[c] for c in sorted(names)]
    for number, cells in rows:
        known = [c for c in sorted(cells) if c in names]
        yield number - header_row - 1, [names[c] for c in known], [cells[c] for c in known]


def sheet_pieces(content: bytes, sheet: str) -> Iterator[tuple]:
    """``(status, headers, rows)`` of one workbook, in pieces of at most PIECE rows.

    ``rows`` holds ``(row_number, keys, values)`` where ``row_number`` counts
    from the row after the header, so skipped rows leave gaps.  Header names
    are stripped; cells under no header are left out.  A sheet with more rows
    is read to its end first, so that damage further down leaves no rows.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        part = _sheet_part(z, sheet)
        if part is None or part not in z.namelist():
            yield MISSING_SHEET, None, []
            return
        strings = _shared_strings(z, _related_part(z, "sharedStrings"))
        rows = _named_rows(z, part, strings)
        headers = next(rows)
        if len(set(headers)) != len(headers):
            yield DUPLICATE_HEADERS, headers, []
            return
        piece = list(islice(rows, PIECE))
        more = sum(1 for _ in rows)
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError, OSError, EOFError, *DAMAGED):
        yield NOT_A_WORKBOOK, None, []
        return
    yield OK, headers, piece
    if more:
        rest = islice(_named_rows(z, part, strings), PIECE + 1, None)
        while piece := list(islice(rest, PIECE)):
            yield OK, headers, piece


def decode_workbook(content: bytes, sheet: str):
    """``(status, headers, rows)`` of one workbook, all rows of :func:`sheet_pieces` together."""
    pieces = list(sheet_pieces(content, sheet))
    return *pieces[0][:2], [row for *_, rows in pieces for row in rows]


def read_sheets(files: DataFrame, sheet: str = "AutoPopulate") -> DataFrame:
    """Decode ``sheet`` of every workbook in ``files`` into ``DECODED_SCHEMA`` rows.

    ``files`` has ``object_key`` and ``bucket`` and either ``content`` (the
    bytes) or ``path`` (where the task reads them).  With paths, only keys
    and paths travel through joins and shuffles; each decoding task reads
    its own objects.  An object that cannot be read is ``missing_object``.
    """
    source = "content" if "content" in files.columns else "path"

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["object_key", "bucket", "status", "headers",
                                           "row_number", "keys", "vals"])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []  # of several workbooks, as most are small
        for pdf in batches:
            for key, bucket, value in zip(pdf["object_key"], pdf["bucket"], pdf[source]):
                if source == "content":
                    content = bytes(value)
                else:
                    try:
                        content = read_object(value)
                    except (OSError, ValueError):
                        out.append((key, bucket, MISSING_OBJECT, None, None, None, None))
                        continue
                for i, (status, headers, rows) in enumerate(sheet_pieces(content, sheet)):
                    out += [] if i else [(key, bucket, status, headers, None, None, None)]
                    out += [(key, bucket, None, headers, n, k, v) for n, k, v in rows]
                    if len(out) >= PIECE:
                        yield frame(out)
                        out = []
        if out:
            yield frame(out)

    # Workbooks are small beside the time they take: as stored, thousands of them would be one task's.
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    by = ["path"] if source == "path" else ["bucket", "object_key"]
    return files.select("object_key", "bucket", source).repartition(tasks, *by).mapInPandas(decode, DECODED_SCHEMA)


def file_statuses(decoded: DataFrame) -> DataFrame:
    """One row per decoded file: status and header names."""
    return decoded.where(F.col("row_number").isNull()).select(
        "bucket", "object_key", "status", "headers")


def cell_rows(decoded: DataFrame) -> DataFrame:
    """One row per non-empty data row: headers and a map of header to cell text."""
    return decoded.where(F.col("row_number").isNotNull()).select(
        "bucket", "object_key", "row_number", "headers",
        F.map_from_arrays("keys", "vals").alias("cells"))
