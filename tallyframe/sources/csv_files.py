"""One CSV file per key, at an exact path, written and read by tasks.

Spark names the files it writes itself. Where others expect a file at an agreed path,
the lines of each file go to one task, which streams them to a hidden file beside the
path and then moves that there. A reader never sees half a file, and a repeated task
leaves the same one. No file is ever held whole.
"""

from __future__ import annotations

import csv
import io
import posixpath
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.files import store_of

#: Records of a file handed on at a time.
PIECE = 5000


def safe_key(key: str) -> Column:
    """Whether a key stays below the folder it is joined to: no part of it is empty, ``.`` or ``..``."""
    return ~F.concat(F.lit("/"), F.col(key), F.lit("/")).rlike(r"/\.{0,2}/")


def write_files(lines: DataFrame, root: str, key: str = "output_key", order: str = "line_no", line: str = "line") -> DataFrame:
    """Writes ``lines`` to one file per key, at ``root/<key>``, each line ended by a line feed.

    Returns a lazy DataFrame of ``key`` and ``lines``, their number; the files are written
    when it is computed. A file that is there already is replaced if the store can do so in
    one step, else kept. Keys that would leave ``root`` raise ``ValueError``.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = store_of(root)
        rows = ((k.as_py(), text.as_py()) for batch in batches for k, text in zip(batch[key], batch[line]))
        for name, own in groupby(rows, lambda row: row[0]):
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"a key must stay below its folder: {name!r}")
            path = f"{folder}/{name}"
            part = posixpath.join(posixpath.dirname(path), f".{posixpath.basename(path)}.{TaskContext.get().taskAttemptId()}")
            store.create_dir(posixpath.dirname(path), recursive=True)
            n = 0
            with store.open_output_stream(part, compression=None) as stream:
                for _, text in own:
                    stream.write(text.encode() + b"\n")
                    n += 1
            try:
                store.move(part, path)
            except OSError:
                if not store.get_file_info(path).is_file:  # another attempt may have been first
                    raise
                store.delete_file(part)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], [key, "lines"])

    ordered = lines.select(key, order, line).repartition(key).sortWithinPartitions(key, order)
    return ordered.mapInArrow(write, f"{key} string, lines long")


def read_records(keys: DataFrame, root: str, key: str = "output_key") -> DataFrame:
    """The records of the CSV files ``root/<key>``: ``key``, ``record`` (0, 1, 2 in file order) and ``fields``.

    Files may differ in their columns. Fields are text, as written.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = store_of(root)
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for name in batch[key].to_pylist():
                with store.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                    records = enumerate(csv.reader(io.TextIOWrapper(stream, "utf-8", newline="")))
                    for some in batched(records, PIECE):
                        numbers, fields = zip(*some)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(some)), pa.array(numbers, pa.int64()), pa.array(fields, pa.list_(pa.string()))],
                            [key, "record", "fields"])

    tasks = 4 * keys.sparkSession.sparkContext.defaultParallelism  # adaptive execution would merge the few small keys into one
    return keys.select(key).repartition(tasks, key).mapInArrow(read, f"{key} string, record long, fields array<string>")
