"""Declared schemas of the tables the jobs read, and a pruning reader.

Reading with a declared schema keeps every job independent of what a file
writer happened to infer, and lets Spark prune columns at the Parquet scan.
Timestamps carry no zone in the sources and keep their wall-clock time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The 73 order columns of an order image, in table order, with their types.
ORDER_FIELDS: list[tuple[str, str]] = [
    ("order_number", "decimal(18,2)"), ("org_code", "string"), ("order_type_code", "string"),
    ("stage", "string"), ("source_system", "string"), ("batch_num", "string"),
    ("hold_code", "string"), ("order_date", "timestamp"), ("bt_id", "string"),
    ("st_id", "string"), ("entered_date_time", "timestamp"), ("entered_by", "string"),
    ("updated_date_time", "timestamp"), ("updated_by", "string"), ("number_lines", "int"),
    ("full_name", "string"), ("company", "string"), ("address_1", "string"),
    ("address_2", "string"), ("city", "string"), ("state_province", "string"),
    ("zip", "string"), ("country", "string"), ("phone", "string"),
    ("total_charges", "decimal(19,4)"), ("total_payments", "decimal(19,4)"),
    ("balance", "decimal(19,4)"), ("line_total", "decimal(19,4)"),
    ("line_taxable", "decimal(19,4)"), ("freight_1", "decimal(19,4)"),
    ("handling_1", "decimal(19,4)"), ("tax_1", "decimal(19,4)"), ("line_pay", "decimal(19,4)"),
    ("other_pay", "decimal(19,4)"), ("ar_pay", "decimal(19,4)"), ("tax_author_1", "string"),
    ("tax_rate_1", "double"), ("tax_exempt", "string"), ("terms_code", "string"),
    ("scheduled_date", "timestamp"), ("source_code", "string"), ("discount_rate", "double"),
    ("priority", "int"), ("hold_comment", "string"), ("affect_inventory", "int"),
    ("hold_flag", "int"), ("customer_reference", "string"),
    ("undiscounted_total", "decimal(19,4)"), ("backorders", "int"), ("member_type", "string"),
    ("pay_type", "string"), ("pay_number", "string"), ("credit_card_expires", "string"),
    ("authorize", "string"), ("credit_card_name", "string"), ("bo_status", "int"),
    ("bo_release_date", "timestamp"), ("ship_method", "string"), ("total_weight", "double"),
    ("cash_gl_acct", "string"), ("line_pst_taxable", "decimal(19,4)"),
    ("intent_to_edit", "string"), ("prepaid_invoice_reference_num", "int"),
    ("invoice_reference_num", "int"), ("invoice_number", "int"), ("auto_calc_freight", "int"),
    ("co_id", "string"), ("co_member_type", "string"), ("email", "string"), ("fax", "string"),
    ("last_first", "string"), ("company_sort", "string"), ("is_fr_order", "int"),
]
ORDER_COLUMNS: list[str] = [name for name, _ in ORDER_FIELDS]

FIELDS: dict[str, list[tuple[str, str]]] = {
    "members": [
        ("id", "string"), ("title", "string"), ("company", "string"), ("company_sort", "string"),
        ("company_record", "int"), ("full_address", "string"), ("city", "string"),
        ("state_province", "string"), ("zip", "string"), ("chapter", "string"),
        ("last_updated", "timestamp"), ("updated_by", "string"),
    ],
    "member_addresses": [
        ("address_num", "bigint"), ("id", "string"), ("purpose", "string"),
        ("address_1", "string"), ("address_2", "string"), ("city", "string"),
        ("state_province", "string"), ("zip", "string"), ("country", "string"),
        ("full_address", "string"), ("mail_code", "string"), ("last_updated", "timestamp"),
    ],
    "member_flags": [("id", "string"), ("bookstore", "int")],
    "products": [
        ("product_code", "string"), ("product_major", "string"), ("product_minor", "string"),
        ("title", "string"),
    ],
    "ncoa_feed": [
        ("clientid", "string"), ("addressid", "bigint"), ("ncoa_mtype", "string"),
        ("new_add1", "string"), ("new_add2", "string"), ("new_city", "string"),
        ("new_state", "string"), ("new_zip", "string"), ("new_zip4", "string"),
        ("status", "int"),
    ],
    "order_images": [
        ("stmt_id", "bigint"), ("image", "string"), ("commit_ts", "timestamp"),
        ("captured_at", "timestamp"),
    ] + ORDER_FIELDS,
    "workbook_files": [
        ("object_key", "string"), ("bucket", "string"), ("size", "bigint"),
        ("modified_at", "timestamp"), ("content", "binary"),
    ],
    "workbook_events": [("message_id", "string"), ("received_at", "timestamp"), ("body", "string")],
    "staged_files": [
        ("path", "string"), ("file_name", "string"), ("length", "bigint"),
        ("modified_at", "timestamp"), ("content", "binary"),
    ],
    "ingest_ledger": [
        ("run_id", "string"), ("job_id", "bigint"), ("process", "string"),
        ("dataset_id", "string"), ("file_name", "string"), ("source_file_date", "date"),
        ("level", "string"), ("phase", "string"), ("status", "string"), ("message", "string"),
        ("event_ts", "timestamp"),
    ],
    "holdings": [
        ("portfolio_id", "string"), ("symbol", "string"), ("added_at", "timestamp"),
        ("shares", "double"),
    ],
    "daily_quotes": [
        ("symbol", "string"), ("quote_date", "date"), ("open", "double"), ("high", "double"),
        ("low", "double"), ("close", "double"), ("adj_close", "double"), ("volume", "bigint"),
        ("fetched_at", "timestamp"),
    ],
    "quote_replies": [("symbol", "string"), ("status", "int"), ("body", "string")],
}


def ddl(fields: list[tuple[str, str]]) -> str:
    """A DDL schema string for ``(name, type)`` pairs."""
    return ", ".join(f"{name} {kind}" for name, kind in fields)


def schema_ddl(name: str) -> str:
    """The declared schema of table ``name`` as a DDL string."""
    return ddl(FIELDS[name])


def columns_of(name: str) -> list[str]:
    """Column names of table ``name`` in declared order."""
    return [column for column, _ in FIELDS[name]]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` from the folder ``base`` with its declared schema.

    ``columns`` projects right after the scan so that only those columns are
    read from Parquet.  Stored times are wall-clock times: a stored 23:30 is 23:30
    in whatever time zone the session has.
    """
    stored = [(c, "timestamp_ntz" if kind == "timestamp" else kind) for c, kind in FIELDS[name]]
    df = spark.read.schema(ddl(stored)).parquet(table_path(base, name))
    wanted = list(columns) if columns is not None else columns_of(name)
    times = {c for c, kind in stored if kind == "timestamp_ntz"}
    return df.select(*[df[c].cast("timestamp").alias(c) if c in times else c for c in wanted])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).members``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FIELDS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def get(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.base, name, columns)
