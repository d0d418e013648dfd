"""Uploaded report workbooks to clean, typed CSV.

Storage notifications announce workbooks; each announced ``.xlsx`` object
is read as bytes, its ``AutoPopulate`` sheet is decoded on the executors,
and the rows are cleaned with Spark expressions: headers stripped and
renamed, missing-value tokens nulled, rows without an ID dropped, counts
and IDs kept only when they are whole numbers.  ``row_number`` is the
row's position after the header, so dropped or empty rows leave gaps.

Failures never stop the other files: each failed object gets one error row
with the first reason that applies.  Output locations claimed by two
workbooks are reported, and every converted workbook gets a status record.

Scale: only announced objects are decoded (a semi-join before the Python
step), one task decodes whole files, and every later step is a column
expression or a join on the object key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import json_string, whole_number
from tallyframe.session import shared_folder
from tallyframe.sources.csv_files import read_records, safe_key, write_files
from tallyframe.sources.files import object_events as parse_object_events
from tallyframe.sources.sinks import path_exists, write_once
from tallyframe.sources.tables import read_table
from tallyframe.sources.workbook import cell_rows, file_statuses, read_sheets

SHEET = "AutoPopulate"
# Output column, source header, type: the renames of the report sheet.
REPORT_COLUMNS = [
    ("ID", "ID", "bigint"),
    ("Name", "Org Name", "string"),
    ("Month", "Calendar Month", "string"),
    ("Year", "Calendar Year", "int"),
    ("Count", "Count of Unique", "bigint"),
    ("Encounters", "Total Number of Encounters", "bigint"),
    ("Appointments", "Total Appointments Recorded", "bigint"),
]
# Cell texts read as a missing value.
MISSING_TOKENS = ["", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan"]
OUTPUT_PREFIX = "output/"
RESULT_COLUMNS = ["object_key", "output_key", "row_number"] + [c for c, _, _ in REPORT_COLUMNS]


def output_key(object_key: str | Column) -> Column:
    """``output/`` + the key without its first folder, ``.xlsx`` -> ``.csv``."""
    k = F.col(object_key) if isinstance(object_key, str) else object_key
    rest = F.regexp_replace(k, r"^[^/]*/", "")
    return F.concat(F.lit(OUTPUT_PREFIX), F.regexp_replace(rest, r"\.xlsx$", ".csv"))


def missing_to_null(c: Column) -> Column:
    """Null for the texts read as a missing value."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def plain_number_text(c: Column) -> Column:
    """Text of a whole number written without its fraction (``3.0`` -> ``3``)."""
    return F.regexp_replace(c, r"^(-?[0-9]+)\.0+$", "$1")


def announced_workbooks(events: DataFrame) -> DataFrame:
    """Distinct announced ``(bucket, object_key)`` ending in ``.xlsx``."""
    return (parse_object_events(events).where(F.col("object_key").endswith(".xlsx"))
            .select("bucket", "object_key").distinct())


def decode_announced(files: DataFrame, announced: DataFrame, sheet: str = SHEET) -> DataFrame:
    """Decode only the stored objects that were announced."""
    wanted = files.join(announced, ["bucket", "object_key"], "left_semi")
    return read_sheets(wanted, sheet)


def conversion_errors(announced: DataFrame, statuses: DataFrame) -> DataFrame:
    """First failing reason per announced object (``missing_object``,
    ``not_a_workbook``, ``missing_sheet``, ``duplicate_headers``,
    ``missing_id_column``); converted objects drop out."""
    joined = announced.join(statuses.withColumn("_stored", F.lit(True)),
                            ["bucket", "object_key"], "left")
    reason = (F.when(F.col("_stored").isNull(), F.lit("missing_object"))
              .when(F.col("status").isNotNull(), F.col("status"))
              .when(~F.array_contains(F.col("headers"), "ID"), F.lit("missing_id_column")))
    return (joined.select("bucket", "object_key", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def converted_objects(statuses: DataFrame) -> DataFrame:
    """Decoded objects with a readable sheet, distinct headers and an ID header."""
    return statuses.where(F.col("status").isNull()
                          & F.array_contains(F.col("headers"), "ID"))


def _cell(header: str) -> Column:
    return F.element_at(F.col("cells"), F.lit(header))


def clean_rows(cells: DataFrame) -> DataFrame:
    """Typed report rows of converted objects; rows without an ID are dropped.

    Data rows exist only for readable sheets with distinct headers, so an
    ``ID`` header is the remaining condition for conversion.
    """
    rows = cells.where(F.array_contains("headers", "ID"))
    columns = []
    for name, header, kind in REPORT_COLUMNS:
        present_as = F.when(F.array_contains("headers", header), _cell(header)).otherwise(
            _cell(name) if name != header else F.lit(None))
        text = missing_to_null(present_as)
        columns.append((name, text, kind))
    texts = rows.select("bucket", "object_key", "row_number", "headers", "cells",
                        *[t.alias(f"_{n}") for n, t, _ in columns])
    kept = texts.where(F.col("_ID").isNotNull())
    typed = [whole_number(F.col(f"_{n}"), k).alias(n) if k != "string"
             else plain_number_text(F.col(f"_{n}")).alias(n) for n, _, k in columns]
    return kept.select("bucket", "object_key", output_key("object_key").alias("output_key"),
                       "row_number", *typed, "headers", "cells")


def extra_headers(headers: str = "headers") -> Column:
    """Named sheet headers that are not report columns, in sheet order."""
    known = ["", *sorted({h for _, h, _ in REPORT_COLUMNS} | {n for n, _, _ in REPORT_COLUMNS})]
    return F.filter(F.col(headers), lambda h: ~h.isin(known))


def csv_field(c: Column) -> Column:
    """A CSV field: quoted when it holds a comma, quote or line break."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(text.isNull(), F.lit(""))
            .when(text.rlike('[,"\r\n]'), quoted).otherwise(text))


def csv_lines(converted: DataFrame, clean: DataFrame) -> DataFrame:
    """``(output_key, bucket, object_key, line_no, line)``: a header line per
    converted workbook, then one line per row with ``row_number`` first and
    pass-through columns after the report ones."""
    source = [output_key("object_key").alias("output_key"), "bucket", "object_key"]
    report = ["row_number"] + [n for n, _, _ in REPORT_COLUMNS]
    extras = F.transform(extra_headers(), lambda h: csv_field(missing_to_null(
        F.element_at(F.col("cells"), h))))
    body = clean.select(*source, F.col("row_number").alias("line_no"),
                        F.concat_ws(",", *[csv_field(F.col(c)) for c in report], extras)
                        .alias("line"))
    header = (converted.dropDuplicates(["bucket", "object_key"])
              .select(*source, F.lit(-1).cast("bigint").alias("line_no"),
                      F.concat_ws(",", *[F.lit(c) for c in report],
                                  F.transform(extra_headers(), csv_field)).alias("line")))
    return header.unionByName(body)


def output_collisions(converted_keys: DataFrame) -> DataFrame:
    """Output keys written by more than one distinct source object."""
    return (converted_keys.select("bucket", "object_key", output_key("object_key").alias("output_key"))
            .distinct()
            .groupBy("output_key")
            .agg(F.array_sort(F.collect_set("object_key")).alias("object_keys"),
                 F.count(F.lit(1)).alias("_sources"))
            .where(F.col("_sources") > 1).drop("_sources"))


def result_records(converted_keys: DataFrame) -> DataFrame:
    """One status record per converted object."""
    out = output_key("object_key")
    body = json_string(F.concat(F.lit("uploaded csv file location - "), out))
    return converted_keys.select("object_key", out.alias("output_key"),
                                 F.lit(200).alias("status_code"), body.alias("body"))


class Conversion:
    """All frames of one conversion, built once from events and files.

    ``files`` holds ``bucket``, ``object_key`` and either the bytes
    (``content``) or where to read them (``path``).
    """

    def __init__(self, events: DataFrame | None, files: DataFrame, sheet: str = SHEET,
                 announced: DataFrame | None = None):
        self.announced = announced if announced is not None else announced_workbooks(events)
        self.decoded = decode_announced(files, self.announced, sheet)
        self.statuses = file_statuses(self.decoded)
        self.cells = cell_rows(self.decoded)
        self.errors = conversion_errors(self.announced, self.statuses)
        self.converted = converted_objects(self.statuses)
        self.clean = clean_rows(self.cells)

    def rows(self) -> DataFrame:
        return self.clean.select(*RESULT_COLUMNS)


def publishers(converted: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The workbook whose CSV lies at each output key: the first by bucket and key, unless
    an earlier one has published there.  Keys that would leave the output folder have none."""
    named = converted.select("bucket", "object_key", output_key("object_key").alias("output_key")).where(safe_key("output_key"))
    first = named.groupBy("output_key").agg(F.min(F.struct("bucket", "object_key")).alias("w")).select("output_key", "w.*")
    return first if earlier is None else first.join(earlier, "output_key", "left_anti")


def write_conversion(conversion: Conversion, dest: str, batch: str = "0") -> None:
    """Write the CSV of each converted workbook to ``dest/<output key>``, header only when no
    row is kept, the typed rows under ``dest/rows``, error rows under
    ``dest/errors``, status records under ``dest/results`` and the workbook behind
    each output under ``dest/outputs``; a batch already written is not written
    again.

    Workbooks that claim the same output never mix or replace each other: the
    first one's CSV stays, ``dest/published`` tells whose it is, and
    ``written_collisions`` names the others.  The decoded sheets are kept in
    memory across the writes, so each workbook is decoded once."""
    conversion.decoded.persist()
    spark, published = conversion.decoded.sparkSession, f"{dest}/published"
    write_once(conversion.rows(), f"{dest}/rows/batch={batch}")
    earlier = spark.read.parquet(published).where(F.col("batch") != batch) if path_exists(spark, published) else None
    own = publishers(conversion.converted, earlier)
    lines = csv_lines(conversion.converted, conversion.clean).join(own, ["output_key", "bucket", "object_key"], "left_semi")
    write_once(write_files(lines, dest).join(own, "output_key"), f"{published}/batch={batch}")
    write_once(conversion.errors, f"{dest}/errors/batch={batch}")
    write_once(conversion.converted.select("bucket", "object_key"), f"{dest}/outputs/batch={batch}")
    write_once(result_records(conversion.converted), f"{dest}/results/batch={batch}", "json")
    conversion.decoded.unpersist()


def written_collisions(spark: SparkSession, dest: str) -> DataFrame:
    """Output keys that more than one workbook claimed, over all batches written to ``dest``."""
    return output_collisions(spark.read.parquet(f"{dest}/outputs"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------

def _conversion(spark: SparkSession, base: str) -> Conversion:
    return Conversion(read_table(spark, base, "workbook_events"),
                      read_table(spark, base, "workbook_files",
                                 ["object_key", "bucket", "content"]))


def object_events(spark: SparkSession, base: str) -> DataFrame:
    """One row per object announced by a storage notification."""
    return parse_object_events(read_table(spark, base, "workbook_events"))


def workbook_sheet_rows(spark: SparkSession, base: str, sheet: str = SHEET) -> DataFrame:
    """Text cells of every stored workbook's report sheet, before cleaning."""
    files = read_table(spark, base, "workbook_files", ["object_key", "bucket", "content"])
    return cell_rows(read_sheets(files, sheet)).select("object_key", "row_number", "cells")


def workbook_errors(spark: SparkSession, base: str) -> DataFrame:
    """Announced workbooks that cannot be converted, with the first reason."""
    return _conversion(spark, base).errors


def workbooks_to_csv(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, typed rows of every converted workbook."""
    return _conversion(spark, base).rows()


def csv_output_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Output locations claimed by more than one converted workbook."""
    return output_collisions(_conversion(spark, base).converted)


def conversion_results(spark: SparkSession, base: str) -> DataFrame:
    """One status record per converted workbook."""
    return result_records(_conversion(spark, base).converted)


def folder_of(object_key: str = "object_key") -> Column:
    """The folder part of an object key (``in/site012-03``)."""
    return F.regexp_extract(F.col(object_key), r"^(.*)/[^/]*$", 1)


def conversion_summary_by_folder(spark: SparkSession, base: str) -> DataFrame:
    """Per upload folder: workbooks announced, converted and failed, and rows kept.

    One aggregation over the decoder's output, so each workbook is decoded once.
    """
    conv = _conversion(spark, base)
    file_row = F.col("row_number").isNull()
    has_id = F.array_contains("headers", "ID")
    id_text = missing_to_null(F.element_at(F.map_from_arrays("keys", "vals"), F.lit("ID")))
    per_object = conv.decoded.groupBy("bucket", "object_key").agg(
        F.count(F.when(~file_row & has_id & id_text.isNotNull(), 1)).alias("_rows"),
        F.max(F.when(file_row, F.col("status").isNull() & has_id)).alias("_ok"))
    converted = F.coalesce(F.col("_ok"), F.lit(False))
    return (conv.announced.join(per_object, ["bucket", "object_key"], "left")
            .groupBy("bucket", folder_of().alias("folder")).agg(
                F.count(F.lit(1)).alias("announced"),
                F.count(F.when(converted, 1)).alias("converted"),
                F.count(F.when(~converted, 1)).alias("failed"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows")))


def published_csv_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every published CSV, read back from its location; those that
    several workbooks claim are left out."""
    dest, conversion = f"{shared_folder(spark)}/workbooks-{uuid.uuid4()}", _conversion(spark, base)
    write_conversion(conversion, dest)
    keys = spark.read.parquet(f"{dest}/published").join(written_collisions(spark, dest), "output_key", "left_anti")
    return read_records(keys, dest)


def sheet_preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows of each converted workbook."""
    from tallyframe.operators.relational import preview

    return preview(_conversion(spark, base).rows(), "object_key", "row_number", n)


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def month_number(c: Column) -> Column:
    """1 to 12 for a full English month name or such a number, else null."""
    text = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    named = F.nullif(F.array_position(F.array(*[F.lit(m) for m in MONTHS]), text).cast("int"), F.lit(0))
    number = F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))
    return F.coalesce(named, F.when(number.between(1, 12), number))


def encounter_totals(spark: SparkSession, base: str) -> DataFrame:
    """Encounters and appointments per reporting site and month, over all converted workbooks."""
    rows = _conversion(spark, base).rows()
    return (rows.groupBy(folder_of().alias("folder"), F.col("Year").alias("year"), month_number(F.col("Month")).alias("month"))
            .agg(F.count_distinct("object_key").alias("reports"), F.count(F.lit(1)).alias("rows"),
                 F.sum("Encounters").alias("encounters"), F.sum("Appointments").alias("appointments")))
