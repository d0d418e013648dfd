"""Audit order updates continuously as their images arrive.

Images of one update can arrive in different micro-batches, in either order and
any time apart.  Images that could fire a rule are stored in a table partitioned
by ranges of the statement number.  Each micro-batch pairs its images with the
stored ones of the same updates by the few columns that the rules need, and reads
whole images only of the pairs that it completes and that fire; a pair that was
complete before, and so is written, is left out.  Nothing is forgotten, and a
redelivered image adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.audit import (DEFAULT_RULES, IMAGE_COLUMNS, PAIR_KEY, RULE_COLUMNS, AuditRules,
                                    change_pairs, could_fire, fired_rules, write_audit)
from tallyframe.sources.tables import FIELDS, ddl, schema_ddl
from tallyframe.streaming import batch_key, start_query

#: Statements per partition of the stored images.
RANGE = 1_000_000
STORED_KEY = ["statements", *PAIR_KEY]
#: Most updates sent to every task, about 200 MB.
SENT = 2_000_000
STORED = ddl([f for f in FIELDS["order_images"] if f[0] in {*PAIR_KEY, "image", *IMAGE_COLUMNS}]
             + [("statements", "bigint"), ("part", "string")])


def fired_updates(images: DataFrame, part: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Updates that the stored ``images`` of ``part`` complete and that may fire a rule.

    Only the columns that the rules need are read and shuffled.  Where different rows
    claim one image, each of them counts here.
    """
    new = images.where(F.col("part") == part).select(*STORED_KEY).distinct()
    related = images.select(*STORED_KEY, "image", "part", *RULE_COLUMNS).join(new, STORED_KEY, "left_semi")

    def rows(image: str) -> Column:
        return F.collect_set(F.when(F.col("image") == image, F.struct(*RULE_COLUMNS)))

    def was_there(image: str) -> Column:
        return F.max((F.col("image") == image) & (F.col("part") != part))

    pairs = (related.groupBy(*STORED_KEY)
             .agg(rows("deleted").alias("before"), rows("inserted").alias("after"),
                  (was_there("deleted") & was_there("inserted")).alias("written"))
             .where(~F.col("written")))
    return (pairs.withColumn("before", F.explode("before")).withColumn("after", F.explode("after"))
            .where(F.size(fired_rules(rules)) > 0).select(*STORED_KEY).distinct())


def completed_pairs(images: DataFrame, updates: DataFrame, columns: list[str] = IMAGE_COLUMNS) -> DataFrame:
    """Pairs of the stored ``images`` of ``updates``, with all ``columns``.

    Up to ``SENT`` updates go to every task, so that the images of other updates stay where they are.
    """
    if updates.count() <= SENT:
        updates = F.broadcast(updates)
    return change_pairs(images.join(updates, STORED_KEY, "left_semi"), columns)


def stream_audit(spark: SparkSession, source: str, dest: str, checkpoint: str,
                 rules: AuditRules = DEFAULT_RULES, files_per_batch: int = 1,
                 available_now: bool = True, columns: list[str] = IMAGE_COLUMNS) -> StreamingQuery:
    """Start the audit stream over the image files arriving in ``source``.

    Audit rows go to ``dest/audit`` and alerts to ``dest/alerts``, both under
    ``batch_id=<query>-<n>``; the images that could fire a rule are kept in
    ``dest/images``.  ``columns`` are the order columns to keep, as in the batch job.
    A query with a new checkpoint on an old ``dest`` writes only pairs that are not
    there.  With ``available_now`` the query processes what has arrived and stops.
    """
    stored = f"{dest}/images"
    images = (spark.readStream.schema(schema_ddl("order_images"))
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch_key(spark, checkpoint, batch_id)
        (batch.where(could_fire(rules)).drop("captured_at")
         .withColumns({"statements": F.floor(F.col("stmt_id") / RANGE), "part": F.lit(part)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("statements", "part").parquet(stored))
        kept = spark.read.schema(STORED).parquet(stored)
        updates = fired_updates(kept, part, rules).persist()
        write_audit(completed_pairs(kept, updates, columns),
                    f"{dest}/audit/batch_id={part}", f"{dest}/alerts/batch_id={part}", rules)
        updates.unpersist()

    writer = images.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return start_query(spark, writer.start)
