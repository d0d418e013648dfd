"""tallyframe: operational data jobs expressed as Spark DataFrame transformations.

The package turns a handful of everyday data-operations tasks into Spark jobs:

* collapsing dates into consecutive ranges (``operators.ranges``),
* applying a postal change-of-address feed to member tables with history and
  audit log (``plans.addresses``),
* auditing order updates from their before and after images (``plans.audit``),
* converting uploaded report workbooks into clean CSV (``plans.workbooks``),
* ingesting staged files incrementally against a ledger (``plans.ingest``),
* assembling portfolio quotes (``plans.quotes``),

with Structured Streaming forms of the event-driven ones in ``streaming``.
Every job is declarative: it reads Parquet tables, composes built-in Spark
expressions and lets Catalyst plan the work.  Python runs on executors only
where a workbook has to be decoded or an outside service called.
"""

__all__ = ["session"]
