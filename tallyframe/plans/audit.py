"""Order update audit: flag suspicious updates from before and after images.

An update statement leaves a 'deleted' (before) and an 'inserted' (after)
image of each row it touched.  Two rules are evaluated on every pair, not
just one row per statement:

* stage regression: a completed or invoiced order moved back to shippaper;
* late amount change: a completed or invoiced regular, credit or return
  order whose total changed by strictly more than ten cents (exact decimal
  arithmetic, a new total of zero is exempt, a null total never fires).

Each firing rule writes both images to the audit table, labelled with the
rule and the image; a pair firing both rules writes four rows.  Stage
regressions also raise one alert each.

Scale: pairing is a single aggregation on ``(stmt_id, order_number)``, which
also collapses redelivered copies map-side; everything after it is narrow,
so the same code runs on a stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import code, code_in, fixed_decimal
from tallyframe.sources.sinks import write_once
from tallyframe.sources.tables import ORDER_COLUMNS, read_table

PAIR_KEY = ["stmt_id", "order_number"]
IMAGE_COLUMNS = ["commit_ts", "captured_at"] + ORDER_COLUMNS


@dataclass(frozen=True)
class AuditRules:
    """Codes are compared ignoring case and trailing spaces."""

    finished_stages: tuple[str, ...] = ("completed", "invoice")
    regressed_stages: tuple[str, ...] = ("shippaper",)
    amount_types: tuple[str, ...] = ("return", "credit", "reg")
    tolerance: Decimal = Decimal("0.1")
    alert_subject: str = "Merged order happens (stage)"
    alert_prefix: str = "for order "


DEFAULT_RULES = AuditRules()


# Image columns the rules and the compact views need.
RULE_COLUMNS = ["commit_ts", "stage", "order_type_code", "total_charges"]


def change_pairs(images: DataFrame, columns: list[str] = IMAGE_COLUMNS) -> DataFrame:
    """``(stmt_id, order_number, before, after)`` for every paired update.

    ``before`` and ``after`` are structs of ``columns``; pass only what the
    caller needs so the scan reads no other column.  Inserts and deletes have
    one image only and drop out; copies of an image collapse in the
    aggregation, partially before the shuffle.  Should two different rows
    claim the same image, the smallest wins, so the result never depends on
    arrival order.
    """
    row = F.struct(*columns)
    before = F.min(F.when(F.col("image") == "deleted", row))
    after = F.min(F.when(F.col("image") == "inserted", row))
    return (images.groupBy(*PAIR_KEY).agg(before.alias("before"), after.alias("after"))
            .where(F.col("before").isNotNull() & F.col("after").isNotNull()))


def could_fire(rules: AuditRules = DEFAULT_RULES) -> Column:
    """Whether an image alone leaves either rule possible; both need a finished order before."""
    regular = (code_in("order_type_code", rules.amount_types)
               & F.col("total_charges").isNotNull() & (F.col("total_charges") != 0))
    return F.coalesce(F.when(F.col("image") == "deleted", code_in("stage", rules.finished_stages))
                      .otherwise(code_in("stage", rules.regressed_stages) | regular), F.lit(False))


def stage_rule(rules: AuditRules = DEFAULT_RULES) -> Column:
    """A finished order (completed or invoice) moved back to shippaper."""
    return F.coalesce(code_in("before.stage", rules.finished_stages)
                      & code_in("after.stage", rules.regressed_stages), F.lit(False))


def amount_delta(old: Column, new: Column) -> Column:
    """New total minus old total, exact."""
    return new - old


def amount_rule(rules: AuditRules = DEFAULT_RULES) -> Column:
    """A finished regular, credit or return order whose total changed by more than the tolerance."""
    old, new = F.col("before.total_charges"), F.col("after.total_charges")
    fired = (code_in("before.order_type_code", rules.amount_types)
             & code_in("after.order_type_code", rules.amount_types)
             & code_in("before.stage", rules.finished_stages)
             & old.isNotNull() & new.isNotNull() & (new != 0)
             & (F.abs(amount_delta(old, new)) > F.lit(rules.tolerance)))
    return F.coalesce(fired, F.lit(False))


def fired_rules(rules: AuditRules = DEFAULT_RULES) -> Column:
    """Names of the rules a pair fires, in rule order."""
    return F.array_compact(F.array(F.when(stage_rule(rules), F.lit("stage")),
                                   F.when(amount_rule(rules), F.lit("amount"))))


def audit_rows(pairs: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Both images of every pair for each rule it fires, with all columns."""
    images = F.array(F.struct(F.lit("before").alias("image"), F.col("before").alias("row")),
                     F.struct(F.lit("after").alias("image"), F.col("after").alias("row")))
    fields = [f.name for f in pairs.schema["before"].dataType.fields if f.name != "order_number"]
    hits = pairs.select(*PAIR_KEY, F.explode(fired_rules(rules)).alias("rule"), "before", "after")
    return hits.select(*PAIR_KEY, "rule", F.explode(images).alias("i")).select(
        "stmt_id", "rule", F.col("i.image").alias("image"), "order_number",
        *[F.col(f"i.row.{c}").alias(c) for c in fields])


def alerts(pairs: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """One alert per stage regression; the amount rule raises none."""
    return pairs.where(stage_rule(rules)).select(
        *PAIR_KEY, F.lit(rules.alert_subject).alias("subject"),
        F.concat(F.lit(rules.alert_prefix), fixed_decimal("order_number", 2)).alias("message"))


def changed_columns(pairs: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Names of the order columns whose before and after values differ."""
    names = F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c))
                      for c in columns])
    return (pairs.select(*PAIR_KEY, F.array_compact(names).alias("changed"))
            .where(F.size("changed") > 0))


AUDIT_VIEW = ["stmt_id", "rule", "image", "order_number", "commit_ts", "stage",
              "order_type_code", "total_charges"]


def audit_view(audit: DataFrame) -> DataFrame:
    """The compact columns of audit rows."""
    return audit.select(*AUDIT_VIEW)


def alerts_of(audit: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """The alerts of written audit rows, which hold one row per image and rule."""
    regressed = audit.where((F.col("rule") == "stage") & (F.col("image") == "after"))
    return regressed.select(
        *PAIR_KEY, F.lit(rules.alert_subject).alias("subject"),
        F.concat(F.lit(rules.alert_prefix), fixed_decimal("order_number", 2)).alias("message"))


def write_audit(pairs: DataFrame, audit_dir: str, alerts_dir: str,
                rules: AuditRules = DEFAULT_RULES) -> None:
    """Write the audit rows of ``pairs``, then the alerts that follow from them, each once."""
    write_once(audit_rows(pairs, rules), audit_dir)
    write_once(alerts_of(pairs.sparkSession.read.parquet(audit_dir), rules), alerts_dir)


def run_order_audit(images: DataFrame, audit_dir: str, alerts_dir: str, batch: str,
                    rules: AuditRules = DEFAULT_RULES,
                    columns: list[str] = IMAGE_COLUMNS) -> None:
    """Append the audit rows and alerts of ``images``.

    ``columns`` are the order columns to keep (all 73 by default); leave out card
    fields to keep them from the audit table.  The columns the rules need stay.
    Each output goes under ``batch=<batch>``; a batch already written is not
    written again, so rerunning a batch after a failure does not repeat rows.
    """
    kept = [c for c in IMAGE_COLUMNS if c in columns or c in RULE_COLUMNS]
    write_audit(change_pairs(images.where(could_fire(rules)), kept), f"{audit_dir}/batch={batch}",
                f"{alerts_dir}/batch={batch}", rules)


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------

def _pairs(spark: SparkSession, base: str, columns: list[str] = RULE_COLUMNS) -> DataFrame:
    images = read_table(spark, base, "order_images", PAIR_KEY + ["image"] + columns)
    return change_pairs(images, columns)


def _suspects(spark: SparkSession, base: str, rules: AuditRules) -> DataFrame:
    """Pairs of the images that leave a rule possible; the others are never shuffled.

    Where different rows claim one image, those that rule both rules out don't count.
    """
    images = read_table(spark, base, "order_images", PAIR_KEY + ["image"] + RULE_COLUMNS)
    return change_pairs(images.where(could_fire(rules)), RULE_COLUMNS)


def order_change_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Before and after stage, type and total of every paired order update."""
    return _pairs(spark, base).select(
        *PAIR_KEY, F.col("after.commit_ts").alias("commit_ts"),
        F.col("before.stage").alias("before_stage"), F.col("after.stage").alias("after_stage"),
        F.col("before.order_type_code").alias("before_order_type_code"),
        F.col("after.order_type_code").alias("after_order_type_code"),
        F.col("before.total_charges").alias("before_total_charges"),
        F.col("after.total_charges").alias("after_total_charges"))


def stage_regressions(spark: SparkSession, base: str,
                      rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Paired updates that moved a finished order back to shippaper."""
    return _suspects(spark, base, rules).where(stage_rule(rules)).select(
        *PAIR_KEY, F.col("after.commit_ts").alias("commit_ts"),
        F.col("before.stage").alias("before_stage"), F.col("after.stage").alias("after_stage"))


def late_amount_changes(spark: SparkSession, base: str,
                        rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Paired updates that changed a finished order's total by more than the tolerance."""
    return _suspects(spark, base, rules).where(amount_rule(rules)).select(
        *PAIR_KEY, F.col("before.stage").alias("before_stage"),
        F.col("before.total_charges").alias("before_total"),
        F.col("after.total_charges").alias("after_total"),
        amount_delta(F.col("before.total_charges"), F.col("after.total_charges")).alias("delta"))


def order_audit(spark: SparkSession, base: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Both images of every update for each rule it fires."""
    return audit_view(audit_rows(_suspects(spark, base, rules), rules))


def order_alerts(spark: SparkSession, base: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """One alert per stage regression."""
    return alerts(_suspects(spark, base, rules), rules)


def audit_hits_by_day(spark: SparkSession, base: str,
                      rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Per commit day and rule, how many order updates fired it: the trend an
    operations team watches."""
    pairs = _suspects(spark, base, rules)
    hits = pairs.select(F.to_date("after.commit_ts").alias("day"),
                        F.explode(fired_rules(rules)).alias("rule"))
    return hits.groupBy("day", "rule").agg(F.count(F.lit(1)).alias("updates"))


def capture_lag_days(spark: SparkSession, base: str) -> DataFrame:
    """Image rows per whole days between statement commit and capture: the
    delay a streaming audit must wait for the second image of a pair."""
    images = read_table(spark, base, "order_images",
                        PAIR_KEY + ["image", "commit_ts", "captured_at"]).distinct()
    lag = F.floor((F.unix_micros("captured_at") - F.unix_micros("commit_ts")) / 86_400_000_000)
    return images.groupBy(lag.cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("images"))


def changed_order_columns(spark: SparkSession, base: str) -> DataFrame:
    """Names of the order columns each paired update changed."""
    return changed_columns(_pairs(spark, base, ORDER_COLUMNS))


def order_events(images: DataFrame, columns: list[str]) -> DataFrame:
    """What each statement left of each order: ``commit_ts``, ``columns`` and ``removed``.

    A statement that only deletes an order removes it; its ``columns`` are null.
    Copies of an image count once.
    """
    row = F.struct("commit_ts", *columns)
    new = F.min(F.when(F.col("image") == "inserted", row))
    old = F.min(F.when(F.col("image") == "deleted", F.col("commit_ts")))
    return images.groupBy(*PAIR_KEY).agg(new.alias("new"), old.alias("old")).select(
        *PAIR_KEY, *[f"new.{c}" for c in columns], F.coalesce("new.commit_ts", "old").alias("commit_ts"),
        F.col("new").isNull().alias("removed"))


def stage_spans(images: DataFrame) -> DataFrame:
    """How long each order stayed in each stage, one row per unbroken run of a stage.

    A statement that only deletes an order ends its run.  Stages that differ in
    case or trailing spaces are the same stage.  ``left_at`` and ``seconds`` are
    null for the stage an order is still in.
    """
    in_order = Window.partitionBy("order_number").orderBy("commit_ts", "stmt_id")
    state = F.struct("removed", code("stage"))
    events = (order_events(images, ["stage"])
              .withColumn("starts", F.col("removed") | ~F.lag(state).over(in_order).eqNullSafe(state))
              .withColumn("number", F.row_number().over(in_order))
              .withColumn("events", F.count(F.lit(1)).over(Window.partitionBy("order_number"))))
    following = F.coalesce(F.lead("number").over(in_order), F.col("events") + 1)
    spans = (events.where("starts").withColumn("left_at", F.lead("commit_ts").over(in_order))
             .withColumn("updates", following - F.col("number")).where("not removed"))
    return spans.select("order_number", "stmt_id", "stage", F.col("commit_ts").alias("entered_at"), "left_at", "updates",
                        F.timestamp_diff("SECOND", F.col("commit_ts"), F.col("left_at")).alias("seconds"))


def latest_orders(images: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """The orders as they stand after the last statement on each, removed ones left out."""
    values = [c for c in columns if c != "order_number"]
    last = F.max_by(F.struct("removed", *values), F.struct("commit_ts", "stmt_id")).alias("row")
    at = F.max(F.struct("commit_ts", "stmt_id")).alias("at")
    return (order_events(images, values).groupBy("order_number").agg(at, last).where("not row.removed")
            .select("order_number", "at.stmt_id", "at.commit_ts", *[f"row.{c}" for c in values]))


def current_orders(spark: SparkSession, base: str) -> DataFrame:
    """The order table as its captured changes leave it."""
    return latest_orders(read_table(spark, base, "order_images"))


def stages_by_day(images: DataFrame) -> DataFrame:
    """Orders in each stage at the end of every calendar day, with their total charges.

    Each order's last event of a day adds it to a stage from that day on and takes it
    away on the day of its next one. Only these changes, summed by day and stage, are
    accumulated, so the work follows the number of events and not of orders times days.
    """
    last = F.max(F.struct("commit_ts", "stmt_id", "removed", F.lower(F.rtrim("stage")).alias("stage"), "total_charges"))
    days = (order_events(images, ["stage", "total_charges"]).where("commit_ts is not null")
            .groupBy("order_number", F.to_date("commit_ts").alias("day")).agg(last.alias("event"))
            .withColumn("until", F.lead("day").over(Window.partitionBy("order_number").orderBy("day")))
            .where("not event.removed"))
    total = F.col("event.total_charges")
    enters, leaves = (F.struct(F.col(day).alias("day"), F.lit(sign).alias("orders"), (total * sign).alias("total"),
                               F.when(total.isNotNull(), sign).otherwise(0).alias("known"))
                      for day, sign in (("day", 1), ("until", -1)))
    changes = (days.select("event.stage", F.explode(F.array(enters, leaves)).alias("change"))
               .select("stage", "change.*").where("day is not null").groupBy("stage", "day")
               .agg(*[F.sum(c).alias(c) for c in ("orders", "total", "known")]))
    by_day = Window.partitionBy("stage").orderBy("day")
    end = images.agg(F.date_add(F.to_date(F.max("commit_ts")), 1)).scalar()
    running = changes.select(
        "stage", "day", F.coalesce(F.lead("day").over(by_day), end).alias("until"),
        *[F.sum(c).over(by_day).alias(c) for c in ("orders", "total", "known")]).where("orders > 0")
    return running.select(
        F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "stage", "orders",
        F.when(F.col("known") > 0, F.col("total")).cast("decimal(29,4)").alias("total_charges"))


def daily_order_stages(spark: SparkSession, base: str) -> DataFrame:
    """How many orders stood in each stage at the end of every day, and their total charges."""
    return stages_by_day(read_table(spark, base, "order_images", [*PAIR_KEY, "image", "commit_ts", "stage", "total_charges"]))


def order_stage_history(spark: SparkSession, base: str) -> DataFrame:
    """How long each order stayed in each stage, from entering it until the next change."""
    return stage_spans(read_table(spark, base, "order_images", [*PAIR_KEY, "image", "commit_ts", "stage"]))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB)
# ---------------------------------------------------------------------------

PAIRS_CTE = """
d AS (SELECT DISTINCT * FROM order_images),
b AS (SELECT * FROM d WHERE image = 'deleted'),
a AS (SELECT * FROM d WHERE image = 'inserted'),
p AS (
  SELECT b.stmt_id, b.order_number, a.commit_ts,
         b.stage AS b_stage, a.stage AS a_stage,
         b.order_type_code AS b_type, a.order_type_code AS a_type,
         b.total_charges AS b_total, a.total_charges AS a_total,
         b.commit_ts AS b_commit, a.commit_ts AS a_commit,
         coalesce(upper(rtrim(b.stage)) IN ('COMPLETED', 'INVOICE')
                  AND upper(rtrim(a.stage)) IN ('SHIPPAPER'), false) AS stage_hit,
         coalesce(upper(rtrim(b.order_type_code)) IN ('RETURN', 'CREDIT', 'REG')
                  AND upper(rtrim(a.order_type_code)) IN ('RETURN', 'CREDIT', 'REG')
                  AND upper(rtrim(b.stage)) IN ('COMPLETED', 'INVOICE')
                  AND b.total_charges IS NOT NULL AND a.total_charges IS NOT NULL
                  AND a.total_charges <> 0
                  AND abs(a.total_charges - b.total_charges) > 0.1, false) AS amount_hit
  FROM b JOIN a ON a.stmt_id = b.stmt_id AND a.order_number = b.order_number
)"""

ORDER_CHANGE_PAIRS_SQL = f"""WITH {PAIRS_CTE}
SELECT stmt_id, order_number, commit_ts, b_stage AS before_stage, a_stage AS after_stage,
       b_type AS before_order_type_code, a_type AS after_order_type_code,
       b_total AS before_total_charges, a_total AS after_total_charges
FROM p"""

STAGE_REGRESSIONS_SQL = f"""WITH {PAIRS_CTE}
SELECT stmt_id, order_number, commit_ts, b_stage AS before_stage, a_stage AS after_stage
FROM p WHERE stage_hit"""

LATE_AMOUNT_CHANGES_SQL = f"""WITH {PAIRS_CTE}
SELECT stmt_id, order_number, b_stage AS before_stage, b_total AS before_total,
       a_total AS after_total, CAST(a_total - b_total AS DECIMAL(20,4)) AS delta
FROM p WHERE amount_hit"""

ORDER_AUDIT_SQL = f"""WITH {PAIRS_CTE},
hits AS (SELECT *, 'stage' AS rule FROM p WHERE stage_hit
         UNION ALL SELECT *, 'amount' AS rule FROM p WHERE amount_hit)
SELECT stmt_id, rule, 'before' AS image, order_number, b_commit AS commit_ts, b_stage AS stage,
       b_type AS order_type_code, b_total AS total_charges FROM hits
UNION ALL
SELECT stmt_id, rule, 'after', order_number, a_commit, a_stage, a_type, a_total FROM hits"""

ORDER_ALERTS_SQL = f"""WITH {PAIRS_CTE}
SELECT stmt_id, order_number, 'Merged order happens (stage)' AS subject,
       'for order ' || CAST(order_number AS VARCHAR) AS message
FROM p WHERE stage_hit"""

CHANGED_ORDER_COLUMNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_images),
b AS (SELECT * FROM d WHERE image = 'deleted'),
a AS (SELECT * FROM d WHERE image = 'inserted'),
c AS (
  SELECT b.stmt_id, b.order_number,
         list_filter([CHANGED_LIST_PLACEHOLDER], lambda x: x IS NOT NULL) AS changed
  FROM b JOIN a ON a.stmt_id = b.stmt_id AND a.order_number = b.order_number)
SELECT * FROM c WHERE len(changed) > 0""".replace(
    "CHANGED_LIST_PLACEHOLDER",
    ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in ORDER_COLUMNS))

AUDIT_HITS_BY_DAY_SQL = f"""WITH {PAIRS_CTE},
hits AS (SELECT commit_ts, 'stage' AS rule FROM p WHERE stage_hit
         UNION ALL SELECT commit_ts, 'amount' FROM p WHERE amount_hit)
SELECT CAST(commit_ts AS DATE) AS day, rule, count(*) AS updates FROM hits GROUP BY 1, 2"""

CAPTURE_LAG_DAYS_SQL = """
SELECT CAST(floor((epoch_us(captured_at) - epoch_us(commit_ts)) / 86400000000) AS INTEGER) AS lag_days,
       count(*) AS images
FROM (SELECT DISTINCT stmt_id, order_number, image, commit_ts, captured_at FROM order_images)
GROUP BY 1"""

ORDER_STAGE_HISTORY_SQL = """
WITH events AS (
  SELECT DISTINCT order_number, stmt_id, commit_ts, stage, false AS removed
  FROM order_images WHERE image = 'inserted'
  UNION ALL
  SELECT DISTINCT order_number, stmt_id, commit_ts, NULL, true FROM order_images d
  WHERE image = 'deleted' AND NOT EXISTS (
    SELECT 1 FROM order_images i
    WHERE i.image = 'inserted' AND i.stmt_id = d.stmt_id AND i.order_number = d.order_number)
),
marked AS (
  SELECT *, lead(commit_ts) OVER w AS next_ts,
         removed OR lag(removed) OVER w IS DISTINCT FROM false
           OR lag(upper(rtrim(stage))) OVER w IS DISTINCT FROM upper(rtrim(stage)) AS starts
  FROM events WINDOW w AS (PARTITION BY order_number ORDER BY commit_ts, stmt_id)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY order_number ORDER BY commit_ts, stmt_id) AS span
  FROM marked
),
spans AS (
  SELECT order_number, first(stmt_id ORDER BY commit_ts, stmt_id) AS stmt_id,
         first(stage ORDER BY commit_ts, stmt_id) AS stage, min(commit_ts) AS entered_at,
         last(next_ts ORDER BY commit_ts, stmt_id) AS left_at, count(*) AS updates
  FROM numbered WHERE NOT removed GROUP BY order_number, span
)
SELECT *, (epoch_us(left_at) - epoch_us(entered_at)) // 1000000 AS seconds FROM spans"""

CURRENT_ORDERS_SQL = f"""
WITH rows AS (SELECT DISTINCT * EXCLUDE (captured_at) FROM order_images),
events AS (
  SELECT *, image = 'deleted' AS removed FROM rows d
  WHERE image = 'inserted' OR NOT EXISTS (
    SELECT 1 FROM rows i WHERE i.image = 'inserted' AND i.stmt_id = d.stmt_id AND i.order_number = d.order_number)
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY commit_ts DESC, stmt_id DESC) = 1
)
SELECT order_number, stmt_id, commit_ts, {", ".join(c for c in ORDER_COLUMNS if c != "order_number")}
FROM events WHERE NOT removed"""

DAILY_ORDER_STAGES_SQL = """
WITH events AS (
  SELECT DISTINCT order_number, stmt_id, commit_ts, stage, total_charges, false AS removed
  FROM order_images WHERE image = 'inserted'
  UNION ALL
  SELECT DISTINCT order_number, stmt_id, commit_ts, NULL, NULL, true FROM order_images d
  WHERE image = 'deleted' AND NOT EXISTS (
    SELECT 1 FROM order_images i
    WHERE i.image = 'inserted' AND i.stmt_id = d.stmt_id AND i.order_number = d.order_number)
),
held AS (
  SELECT *, lead(commit_ts) OVER (PARTITION BY order_number ORDER BY commit_ts, stmt_id) AS next_ts FROM events
),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(commit_ts AS DATE)), max(CAST(commit_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM order_images
)
SELECT day, lower(rtrim(stage)) AS stage, count(*) AS orders, CAST(sum(total_charges) AS DECIMAL(29,4)) AS total_charges
FROM days JOIN held ON commit_ts < day + INTERVAL 1 DAY AND (next_ts IS NULL OR next_ts >= day + INTERVAL 1 DAY)
WHERE NOT removed GROUP BY 1, 2"""
