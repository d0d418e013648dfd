"""Postal change-of-address: apply a feed to member addresses and members.

The job reads the pending feed, keeps the rows whose member, address and
attributes pass the eligibility rules, picks one winning row per feed key,
validates it, and derives every output from that single accepted set:

* the next snapshot of ``member_addresses`` (the new address written in),
* the next snapshot of ``members`` (a MAIN address copied to its member,
  with the chapter and company rules),
* the next snapshot of the feed (accepted keys marked applied),
* archive rows keeping each superseded address,
* audit log rows for the address change and for a blanked company,
* the rejected keys with their reasons; they are applied nowhere and stay
  pending.

A key is applied everywhere or nowhere, all rows carry one ``run_ts``, and a
second run over the outputs accepts nothing because applied rows are no
longer pending.  Codes are compared ignoring case and trailing spaces.

Scale: the feed is filtered on its own columns before any join and reduced
to one row per key with a partial aggregation, so the joins see one row per
key.  Every join is an equi-join on member or address id; adaptive execution
splits a hot member's partition.  The product lookup and the office list are
distinct-key tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import as_timestamp
from tallyframe.functions.text import (address_block, all_nonblank, code, code_equal,
                                       or_blank, starts_with_any, zip_plus4)
from tallyframe.operators.indexing import ordered_index
from tallyframe.operators.mutations import reset_status, set_status, split_rejects, update_from
from tallyframe.session import shared_folder
from tallyframe.sources.sinks import path_exists, write_once
from tallyframe.sources.tables import Tables, columns_of

FEED_KEY = ["clientid", "addressid"]
# Order in which a key's eligible rows compete: the smallest wins.
WINNER_ORDER = ["new_add1", "new_add2", "new_city", "new_state", "new_zip", "new_zip4",
                "ncoa_mtype"]
ADDRESS_FIELDS = ["address_1", "address_2", "city", "state_province", "zip", "country",
                  "full_address"]
LOG_COLUMNS = ["date_time", "log_type", "sub_type", "user_id", "id", "log_text"]


@dataclass(frozen=True)
class AddressRules:
    """Business parameters of an address run."""

    as_of: str = "2024-01-15 00:00:00"
    run_ts: str = "2024-01-16 00:00:00"
    deny_ids: tuple[str, ...] = ("22218",)
    # Titles excluded outright, and title prefixes excluded, ignoring case.
    excluded_titles: tuple[str, ...] = ("SWETS",)
    excluded_title_prefixes: tuple[str, ...] = ("EXHIBIT", "DISTRIBUTOR")
    main_purpose: str = "MAIN"
    office_purpose: str = "OFFICE"
    chapter_major: str = "CHAPT"
    company_reset_move_type: str = "I"
    max_block_length: int = 255
    user: str = "NCOA"
    extra_checks: dict = field(default_factory=dict)


DEFAULT_RULES = AddressRules()


# ---------------------------------------------------------------------------
# Row rules
# ---------------------------------------------------------------------------

def with_new_block(feed: DataFrame) -> DataFrame:
    """Add the mailing block and full ZIP text a feed row would write."""
    return (feed
            .withColumn("new_full_address", address_block("new_add1", "new_add2", "new_city",
                                                          "new_state", "new_zip", "new_zip4"))
            .withColumn("new_zip_text", zip_plus4("new_zip", "new_zip4")))


def fields_complete() -> Column:
    """New street, city, state and ZIP are all non-blank."""
    return all_nonblank("new_add1", "new_city", "new_state", "new_zip")


def title_allowed(rules: AddressRules, title: str = "title") -> Column:
    """The member title passes the exclusion rules (null fails)."""
    t = F.col(title)
    return (t.isNotNull() & ~code(t).isin([x.upper() for x in rules.excluded_titles])
            & ~starts_with_any(t, rules.excluded_title_prefixes))


def not_updated_since(c: str, as_of) -> Column:
    """Never updated, or updated strictly before ``as_of``."""
    return F.col(c).isNull() | (F.col(c) < as_of)


# ---------------------------------------------------------------------------
# Eligibility, winners and validation
# ---------------------------------------------------------------------------

def eligible_winners(feed: DataFrame, members: DataFrame, addresses: DataFrame,
                     flags: DataFrame, rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """One winning eligible feed row per key, with what the outputs need.

    Row-level rules run on the feed alone; the remaining rules depend only
    on the key, so the winner among a key's rows can be chosen before the
    joins.
    """
    as_of = as_timestamp(rules.as_of)
    rows = feed.where(fields_complete() & (F.col("status") == 0)
                      & ~F.col("clientid").isin(list(rules.deny_ids)))
    winner = F.min(F.struct(*WINNER_ORDER)).alias("w")
    per_key = (rows.groupBy(*FEED_KEY).agg(winner, F.count(F.lit(1)).alias("feed_rows"))
               .select(*FEED_KEY, *[F.col(f"w.{c}").alias(c) for c in WINNER_ORDER], "feed_rows"))
    stored = (addresses.where(not_updated_since("last_updated", as_of))
              .select(F.col("address_num").alias("addressid"), F.col("id").alias("clientid"),
                      "purpose", *ADDRESS_FIELDS))
    member = members.where(title_allowed(rules)).select(
        F.col("id").alias("clientid"), "company")
    clear = flags.where(F.col("bookstore") == 0).select(F.col("id").alias("clientid"))
    joined = (per_key.join(stored, FEED_KEY, "inner")
              .join(member, "clientid", "inner")
              .join(clear, "clientid", "left_semi"))
    return with_new_block(joined)


def validation_checks(rules: AddressRules = DEFAULT_RULES) -> dict[str, Column]:
    """Checks a winner must pass to be applied, by reason; true means failed."""
    checks = {"full_address_too_long":
              F.coalesce(F.length("new_full_address") > rules.max_block_length, F.lit(False))}
    checks.update(rules.extra_checks)
    return checks


def accept_or_reject(winners: DataFrame, rules: AddressRules = DEFAULT_RULES
                     ) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected winners; a key is in exactly one of them."""
    return split_rejects(winners, validation_checks(rules))


# ---------------------------------------------------------------------------
# Outputs derived from the accepted set
# ---------------------------------------------------------------------------

def changed_addresses(addresses: DataFrame, accepted: DataFrame,
                      rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """``member_addresses`` with every accepted change written in."""
    changes = accepted.select(F.col("addressid").alias("address_num"),
                              F.col("new_add1").alias("n_add1"),
                              F.col("new_add2").alias("n_add2"),
                              F.col("new_city").alias("n_city"),
                              F.col("new_state").alias("n_state"),
                              F.col("new_zip_text").alias("n_zip"),
                              F.col("new_full_address").alias("n_block"))
    run_ts = as_timestamp(rules.run_ts)
    return update_from(addresses, changes, ["address_num"], {
        "address_1": F.col("n_add1"),
        "address_2": or_blank("n_add2"),
        "city": F.col("n_city"),
        "state_province": F.col("n_state"),
        "zip": F.col("n_zip"),
        "full_address": F.col("n_block"),
        "mail_code": F.lit(""),
        "last_updated": run_ts,
    })


def chapter_codes_of(products: DataFrame, rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Distinct chapter codes with the number of catalogue rows behind each."""
    return (products.where(code_equal("product_major", rules.chapter_major)
                           & F.col("product_minor").isNotNull())
            .groupBy(code("product_minor").alias("chapter"))
            .agg(F.count(F.lit(1)).alias("products")))


def member_changes(members: DataFrame, accepted: DataFrame, addresses: DataFrame,
                   products: DataFrame, rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """``members`` after MAIN changes, plus ``old_company`` as it was stored.

    Among several accepted MAIN keys of a member the highest address id
    wins; any of them with the reset move type can blank the company.
    """
    main = accepted.where(code_equal("purpose", rules.main_purpose))
    latest = F.max_by(F.struct("new_full_address", "new_city", "new_state", "new_zip_text"),
                      F.col("addressid"))
    per_member = (main.groupBy(F.col("clientid").alias("id"))
                  .agg(latest.alias("n"),
                       F.bool_or(code_equal("ncoa_mtype", rules.company_reset_move_type))
                       .alias("reset_move")))
    offices = (addresses.where(code_equal("purpose", rules.office_purpose))
               .select("id").distinct().withColumn("has_office", F.lit(True)))
    chapters = chapter_codes_of(products, rules).select("chapter", F.lit(True).alias("is_chapter"))
    per_member = (per_member.join(offices, "id", "left")
                  .join(chapters, code(F.col("n.new_state")) == F.col("chapter"), "left")
                  .drop("chapter"))
    run_ts = as_timestamp(rules.run_ts)
    blank_company = (F.col("reset_move") & (F.col("t.company_record") == 0)
                     & ~F.coalesce(F.col("has_office"), F.lit(False)))
    blank_company = F.coalesce(blank_company, F.lit(False))
    updated = update_from(members, per_member, ["id"], {
        "full_address": F.col("n.new_full_address"),
        "city": F.col("n.new_city"),
        "state_province": F.col("n.new_state"),
        "zip": F.col("n.new_zip_text"),
        "last_updated": run_ts,
        "updated_by": F.lit(rules.user),
        "chapter": F.when(F.col("is_chapter"), F.col("n.new_state")).otherwise(F.lit("")),
        "company": F.when(blank_company, F.lit("")).otherwise(F.col("t.company")),
        "company_sort": F.when(blank_company, F.lit("")).otherwise(F.col("t.company_sort")),
    }, extra={"old_company": F.col("t.company")})
    return updated


def company_log_rows(changes: DataFrame, rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Log rows for members whose company changed (``member_changes`` rows)."""
    pairs = changes.select("id", "old_company", F.col("company").alias("new_company"))
    changed = (F.col("old_company").isNotNull() & F.col("new_company").isNotNull()
               & (F.rtrim("old_company") != F.rtrim("new_company")))
    return pairs.where(changed).select(
        as_timestamp(rules.run_ts).alias("date_time"), F.lit("Change").alias("log_type"),
        F.lit("Change").alias("sub_type"), F.lit(rules.user).alias("user_id"), "id",
        F.concat(F.lit("Name.Company: "), F.col("old_company"), F.lit(" -> "),
                 F.col("new_company")).alias("log_text"))


def address_log_rows(accepted: DataFrame, rules: AddressRules = DEFAULT_RULES, *keys: str) -> DataFrame:
    """Two log rows per accepted key: the change, and the retired address; ``keys`` names columns to add."""
    change = F.struct(F.lit("Change").alias("sub_type"),
                      F.concat(F.col("purpose"), F.lit(", "), F.col("full_address"),
                               F.lit(" -> "), F.col("new_full_address")).alias("log_text"))
    retire = F.struct(F.lit("Delete").alias("sub_type"),
                      F.concat(F.lit("Nixie, "), F.col("purpose"), F.lit(", "),
                               F.col("full_address")).alias("log_text"))
    return accepted.select(
        as_timestamp(rules.run_ts).alias("date_time"), F.lit("Change").alias("log_type"),
        F.col("clientid").alias("id"), F.explode(F.array(change, retire)).alias("e"), *keys).select(
        "date_time", "log_type", F.col("e.sub_type").alias("sub_type"),
        F.lit(rules.user).alias("user_id"), "id", F.col("e.log_text").alias("log_text"), *keys)


def archive_rows(accepted: DataFrame, rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """The stored address each accepted change supersedes."""
    return accepted.select(
        F.col("clientid").alias("id"), *ADDRESS_FIELDS,
        F.lit("Change of Address").alias("postal_changes"),
        *[F.lit("").alias(c) for c in ("status_changes", "requests", "data_issues", "source")],
        as_timestamp(rules.run_ts).alias("date_time"), F.lit(rules.user).alias("entered_by"))


def applied_feed(feed: DataFrame, accepted: DataFrame) -> DataFrame:
    """The feed with every row of an accepted key marked applied."""
    return set_status(feed, accepted, FEED_KEY, 1)


def change_summary(accepted: DataFrame, rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """One row per accepted key: old and new block, ZIP and whether it is MAIN."""
    return accepted.select(
        F.col("clientid").alias("id"), F.col("addressid").alias("address_num"), "purpose",
        "ncoa_mtype", F.col("full_address").alias("old_full_address"), "new_full_address",
        F.col("new_zip_text").alias("new_zip"),
        F.coalesce(code_equal("purpose", rules.main_purpose), F.lit(False)).alias("is_main"))


@dataclass
class AddressRun:
    accepted: DataFrame
    rejected: DataFrame
    addresses: DataFrame
    members: DataFrame
    feed: DataFrame
    archive: DataFrame
    address_log: DataFrame
    company_log: DataFrame


def apply_address_changes(feed: DataFrame, members: DataFrame, addresses: DataFrame,
                          flags: DataFrame, products: DataFrame,
                          rules: AddressRules = DEFAULT_RULES,
                          materialise=None) -> AddressRun:
    """Every output of one run, derived from one accepted set.

    ``materialise`` may turn the winning feed rows into a stored table (for
    example ``DataFrame.checkpoint``) so that neither the accepted nor the
    rejected ones are computed again for each output.
    """
    winners = eligible_winners(feed, members, addresses, flags, rules)
    accepted, rejected = accept_or_reject(winners if materialise is None else materialise(winners), rules)
    changes = member_changes(members, accepted, addresses, products, rules)
    return AddressRun(
        accepted=accepted,
        rejected=rejected.select(*FEED_KEY, "reasons", "new_full_address"),
        addresses=changed_addresses(addresses, accepted, rules),
        members=changes.drop("old_company"),
        feed=applied_feed(feed, accepted),
        archive=archive_rows(accepted, rules),
        address_log=address_log_rows(accepted, rules),
        company_log=company_log_rows(changes, rules),
    )


def numbered_log(run: AddressRun, rules: AddressRules = DEFAULT_RULES, first: int = 1) -> DataFrame:
    """All log rows of a run with ``seq``, from ``first`` on without gaps: by member, the
    address changes before the company's, each change before the address it retires."""
    rows = address_log_rows(run.accepted, rules, "addressid").unionByName(run.company_log, allowMissingColumns=True)
    return ordered_index(rows, ["id", F.asc_nulls_last("addressid"), "sub_type"], "seq", first).select("seq", *LOG_COLUMNS)


def _stamp(rules: AddressRules) -> str:
    return rules.run_ts.replace(" ", "T").replace(":", "")


def run_address_update(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                       rules: AddressRules = DEFAULT_RULES) -> dict:
    """Write one run's outputs below ``out_dir``; returns counts and the folder of its snapshots.

    The next ``members``, ``member_addresses`` and ``ncoa_feed`` are written
    whole to a folder of the run.  Changes, archive, log and rejects are tables
    that grow by each run's rows; ``seq`` numbers those of the log over all runs,
    in the order the runs were made.  A run is named by its ``run_ts``: one that stopped
    halfway is completed by calling it again with the same tables, and a
    finished one is refused with ``ValueError``.
    """
    stamp, log = _stamp(rules), f"{out_dir}/name_log.parquet"
    snapshots, rejects = f"{out_dir}/snapshots/run={stamp}", f"{out_dir}/rejected_changes.parquet/run={stamp}"
    if path_exists(spark, f"{rejects}/_SUCCESS"):
        raise ValueError(f"run {stamp} is finished; its tables are in {snapshots}")
    run = apply_address_changes(tables["ncoa_feed"], tables["members"],
                                tables["member_addresses"], tables["member_flags"],
                                tables["products"], rules,
                                materialise=lambda df: df.checkpoint(eager=True))
    write_once(run.addresses, f"{snapshots}/member_addresses.parquet")
    write_once(run.members, f"{snapshots}/members.parquet")
    write_once(run.feed, f"{snapshots}/ncoa_feed.parquet")
    write_once(run.archive, f"{out_dir}/nixie.parquet/run={stamp}")
    write_once(change_summary(run.accepted, rules), f"{out_dir}/address_changes.parquet/run={stamp}")
    earlier = spark.read.parquet(log).where(F.col("run") != stamp).agg(F.max("seq")).first()[0] if path_exists(spark, log) else None
    write_once(numbered_log(run, rules, (earlier or 0) + 1), f"{log}/run={stamp}")
    write_once(run.rejected, rejects)
    return {"accepted": run.accepted.count(), "rejected": spark.read.parquet(rejects).count(), "snapshots": snapshots}


def run_address_updates(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                        runs: Sequence[AddressRules]) -> dict[str, DataFrame]:
    """One run after the other, each on the tables that the previous one left; returns those of the last.

    Called again with the same arguments after it stopped, it goes on with the
    first run that isn't finished.
    """
    for rules in runs:
        snapshots = f"{out_dir}/snapshots/run={_stamp(rules)}"
        if not path_exists(spark, f"{out_dir}/rejected_changes.parquet/run={_stamp(rules)}/_SUCCESS"):
            run_address_update(spark, tables, out_dir, rules)
        tables = tables | {name: spark.read.parquet(f"{snapshots}/{name}.parquet") for name in ("members", "member_addresses", "ncoa_feed")}
    return tables


def address_versions(spark: SparkSession, first: DataFrame, out_dir: str, runs: Sequence[AddressRules]) -> DataFrame:
    """Every version of each address of ``first`` over the finished ``runs``, with the time it was valid."""
    columns = ["address_num", "id", "purpose", *ADDRESS_FIELDS, "last_updated"]
    versions = first.select(*columns, F.lit(None).cast("timestamp").alias("made"))
    for rules in runs:
        changed = spark.read.parquet(f"{out_dir}/address_changes.parquet/run={_stamp(rules)}").select("address_num")
        after = spark.read.parquet(f"{out_dir}/snapshots/run={_stamp(rules)}/member_addresses.parquet")
        versions = versions.union(after.join(changed, "address_num", "left_semi").select(*columns, as_timestamp(rules.run_ts)))
    of_address = Window.partitionBy("address_num").orderBy("made")  # a row per run at most
    return versions.select("address_num", F.row_number().over(of_address).alias("version"), "id", "purpose", *ADDRESS_FIELDS,
                           F.col("last_updated").alias("valid_from"), F.lead("made").over(of_address).alias("valid_to"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------

def _run(spark: SparkSession, base: str, rules: AddressRules = DEFAULT_RULES) -> AddressRun:
    t = Tables(spark, base)
    return apply_address_changes(t.ncoa_feed, t.members, t.member_addresses, t.member_flags,
                                 t.products, rules)


def eligible_changes(spark: SparkSession, base: str,
                     rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """One winning eligible feed row per key, with its new address block."""
    t = Tables(spark, base)
    winners = eligible_winners(t.ncoa_feed, t.members, t.member_addresses, t.member_flags, rules)
    return winners.select(*FEED_KEY, "ncoa_mtype", "new_add1", "new_add2", "new_city",
                          "new_state", "new_zip", "new_zip4", "new_full_address", "purpose",
                          F.col("full_address").alias("old_full_address"), "company",
                          "feed_rows")


def rejected_changes(spark: SparkSession, base: str,
                     rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Winners that fail validation, with the reasons."""
    return _run(spark, base, rules).rejected


def address_changes(spark: SparkSession, base: str,
                    rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """The accepted changes of one run."""
    return change_summary(_run(spark, base, rules).accepted, rules)


def updated_addresses(spark: SparkSession, base: str,
                      rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """The next ``member_addresses`` snapshot: accepted changes written in."""
    return _run(spark, base, rules).addresses


def updated_members(spark: SparkSession, base: str,
                    rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """The next ``members`` snapshot: MAIN changes copied with chapter and company rules."""
    return _run(spark, base, rules).members


def feed_status_update(spark: SparkSession, base: str,
                       rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """The next feed snapshot: every row of an accepted key marked applied."""
    return _run(spark, base, rules).feed


def nixie_archive(spark: SparkSession, base: str,
                  rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Archive rows keeping each address an accepted change supersedes."""
    return _run(spark, base, rules).archive


def address_change_log(spark: SparkSession, base: str,
                       rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Two log rows per accepted change: the change and the retired address."""
    return _run(spark, base, rules).address_log


def company_change_log(spark: SparkSession, base: str,
                       rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Log rows for members whose company an accepted MAIN change blanked."""
    return _run(spark, base, rules).company_log


def formatted_feed_addresses(spark: SparkSession, base: str) -> DataFrame:
    """The block and full ZIP every feed row would write."""
    feed = Tables(spark, base).ncoa_feed
    return with_new_block(feed).select(*FEED_KEY, "new_full_address",
                                       F.col("new_zip_text").alias("new_zip"))


def feed_row_checks(spark: SparkSession, base: str,
                    rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Every feed row with the outcome of each eligibility check."""
    t = Tables(spark, base)
    as_of = as_timestamp(rules.as_of)
    member = t.members.select(F.col("id").alias("clientid"), "title", F.lit(True).alias("_m"))
    stored = t.member_addresses.select(F.col("address_num").alias("addressid"),
                                       F.col("id").alias("clientid"), "last_updated",
                                       F.lit(True).alias("_a"))
    flags = t.member_flags.select(F.col("id").alias("clientid"), "bookstore",
                                  F.lit(True).alias("_f"))
    joined = (t.ncoa_feed.join(member, "clientid", "left").join(stored, FEED_KEY, "left")
              .join(flags, "clientid", "left"))
    false = F.lit(False)
    checks = {
        "has_member": F.coalesce(F.col("_m"), false),
        "has_address": F.coalesce(F.col("_a"), false),
        "has_flags": F.coalesce(F.col("_f"), false),
        "title_ok": F.coalesce(F.col("_m") & title_allowed(rules), false),
        "address_not_updated": F.coalesce(F.col("_a") & not_updated_since("last_updated", as_of),
                                          false),
        "fields_nonblank": fields_complete(),
        "bookstore_clear": F.coalesce(F.col("bookstore") == 0, false),
        "pending": F.coalesce(F.col("status") == 0, false),
        "not_denied": F.coalesce(~F.col("clientid").isin(list(rules.deny_ids)), false),
    }
    out = joined.select(*FEED_KEY, *[v.alias(k) for k, v in checks.items()])
    eligible = None
    for name in checks:
        eligible = F.col(name) if eligible is None else eligible & F.col(name)
    return out.withColumn("eligible", eligible)


CHECK_NAMES = ["has_member", "has_address", "has_flags", "title_ok", "address_not_updated",
               "fields_nonblank", "bookstore_clear", "pending", "not_denied"]


def feed_check_failures(spark: SparkSession, base: str,
                        rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Per eligibility check, how many feed rows fail it, and for how many it
    is the only failing check (the rows one fix would release)."""
    checks = feed_row_checks(spark, base, rules)
    failed = sum(F.when(~F.col(c), 1).otherwise(0) for c in CHECK_NAMES)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("passed"))
                                for c in CHECK_NAMES]))
    long = checks.select(failed.alias("failed"), pairs.alias("c"))
    return long.groupBy(F.col("c.check_name").alias("check_name")).agg(
        F.count(F.when(~F.col("c.passed"), 1)).alias("failing_rows"),
        F.count(F.when(~F.col("c.passed") & (F.col("failed") == 1), 1)).alias("sole_failure_rows"))


def main_addresses(addresses: DataFrame, rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Each member's MAIN address; with several, the highest address number,
    as the change job propagates it."""
    main = addresses.where(code_equal("purpose", rules.main_purpose))
    return main.groupBy("id").agg(
        F.max_by(F.struct("address_num", "full_address"), F.col("address_num")).alias("m"),
        F.count(F.lit(1)).alias("main_addresses"))


def stale_member_addresses(spark: SparkSession, base: str,
                           rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Members whose copy of the mailing block differs from their MAIN
    address (nulls compare equal to each other only)."""
    t = Tables(spark, base)
    members = t.get("members", ["id", "full_address"])
    main = main_addresses(t.get("member_addresses", ["id", "address_num", "purpose",
                                                     "full_address"]), rules)
    joined = members.join(main, "id")
    return joined.where(~F.col("full_address").eqNullSafe(F.col("m.full_address"))).select(
        "id", F.col("full_address").alias("member_full_address"),
        F.col("m.address_num").alias("main_address_num"),
        F.col("m.full_address").alias("main_full_address"))


def duplicate_main_addresses(spark: SparkSession, base: str,
                             rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """Members with more than one MAIN address, where the copy on the member
    must pick one."""
    t = Tables(spark, base)
    main = main_addresses(t.get("member_addresses", ["id", "address_num", "purpose",
                                                     "full_address"]), rules)
    return main.where(F.col("main_addresses") > 1).select(
        "id", "main_addresses", F.col("m.address_num").alias("kept_address_num"))


def ncoa_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows per status, null included."""
    return (Tables(spark, base).get("ncoa_feed", ["status"])
            .groupBy("status").agg(F.count(F.lit(1)).alias("rows")))


def ncoa_status_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows per member and status."""
    return (Tables(spark, base).get("ncoa_feed", ["clientid", "status"])
            .groupBy("clientid", "status").agg(F.count(F.lit(1)).alias("rows")))


def feed_status_reset(spark: SparkSession, base: str) -> DataFrame:
    """The feed with applied rows made pending again."""
    return reset_status(Tables(spark, base).ncoa_feed)


def duplicate_feed_keys(spark: SparkSession, base: str) -> DataFrame:
    """Feed keys with more than one row."""
    feed = Tables(spark, base).ncoa_feed
    distinct_rows = (feed.groupBy(*feed.columns)
                     .agg(F.count(F.lit(1)).alias("_n"),
                          F.count(F.when(F.col("status") == 0, 1)).alias("_pending")))
    return (distinct_rows.groupBy(*FEED_KEY)
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum("_pending").cast("bigint").alias("pending_rows"))
            .where(F.col("rows") > 1))


def chapter_codes(spark: SparkSession, base: str,
                  rules: AddressRules = DEFAULT_RULES) -> DataFrame:
    """State codes that count as chapters."""
    return chapter_codes_of(Tables(spark, base).products, rules)


def address_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five tables of an address run, read with their declared schemas."""
    t = Tables(spark, base)
    return {name: t.get(name) for name in
            ("ncoa_feed", "members", "member_addresses", "member_flags", "products")}


#: Three yearly runs, each a day after the date up to which changes count.
YEARLY_RUNS = tuple(AddressRules(as_of=f"{year}-01-15 00:00:00", run_ts=f"{year}-01-16 00:00:00") for year in (2022, 2023, 2024))


def member_log(spark: SparkSession, base: str, runs: Sequence[AddressRules] = YEARLY_RUNS) -> DataFrame:
    """The member log after successive address runs, in the order the changes apply."""
    out_dir = f"{shared_folder(spark)}/member-log-{uuid.uuid4()}"
    run_address_updates(spark, address_tables(spark, base), out_dir, runs)
    return spark.read.parquet(f"{out_dir}/name_log.parquet").select("seq", *LOG_COLUMNS)


def address_history(spark: SparkSession, base: str, runs: Sequence[AddressRules] = YEARLY_RUNS) -> DataFrame:
    """Every version of each member address with the time it was valid, over successive address runs."""
    out_dir, tables = f"{shared_folder(spark)}/address-history-{uuid.uuid4()}", address_tables(spark, base)
    run_address_updates(spark, tables, out_dir, runs)
    return address_versions(spark, tables["member_addresses"], out_dir, runs)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB) with the default parameters
# ---------------------------------------------------------------------------

_BLANK = "rtrim(coalesce({0}, '')) = ''"
_NONBLANK = "rtrim(coalesce({0}, '')) <> ''"

FEED_BLOCK_CTE = f"""
feed_block AS (
  SELECT f.*,
    CASE WHEN {_NONBLANK.format('new_add1')} THEN new_add1 ELSE '' END
    || CASE WHEN {_NONBLANK.format('new_add2')} THEN chr(13) || new_add2 ELSE '' END
    || CASE WHEN {_NONBLANK.format('new_city')} THEN chr(13) || rtrim(new_city) ELSE '' END
    || CASE WHEN {_NONBLANK.format('new_state')} THEN ', ' || new_state ELSE '' END
    || CASE WHEN {_BLANK.format('new_zip4')} THEN ' ' || new_zip
            WHEN {_NONBLANK.format('new_zip')} THEN ' ' || rtrim(new_zip) || '-' || new_zip4
            ELSE '' END AS new_full_address,
    CASE WHEN {_BLANK.format('new_zip4')} THEN new_zip
         WHEN {_NONBLANK.format('new_zip')} THEN rtrim(new_zip) || '-' || new_zip4
         ELSE '' END AS new_zip_text
  FROM ncoa_feed f
)"""

WINNERS_CTE = f"""{FEED_BLOCK_CTE},
eligible_rows AS (
  SELECT r.*, a.purpose, a.address_1, a.address_2, a.city, a.state_province, a.zip, a.country,
         a.full_address, m.company
  FROM feed_block r
  JOIN members m ON m.id = r.clientid
  JOIN member_addresses a ON a.address_num = r.addressid AND a.id = r.clientid
  JOIN member_flags fl ON fl.id = r.clientid
  WHERE {_NONBLANK.format('r.new_add1')} AND {_NONBLANK.format('r.new_city')}
    AND {_NONBLANK.format('r.new_state')} AND {_NONBLANK.format('r.new_zip')}
    AND r.status = 0 AND r.clientid NOT IN ('22218')
    AND m.title IS NOT NULL AND upper(rtrim(m.title)) <> 'SWETS'
    AND NOT starts_with(upper(m.title), 'EXHIBIT') AND NOT starts_with(upper(m.title), 'DISTRIBUTOR')
    AND (a.last_updated IS NULL OR a.last_updated < TIMESTAMP '2024-01-15 00:00:00')
    AND fl.bookstore = 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY clientid, addressid
              ORDER BY new_add1 NULLS FIRST, new_add2 NULLS FIRST, new_city NULLS FIRST,
                       new_state NULLS FIRST, new_zip NULLS FIRST, new_zip4 NULLS FIRST,
                       ncoa_mtype NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY clientid, addressid) AS feed_rows
  FROM eligible_rows
),
winners AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
accepted AS (SELECT * FROM winners WHERE coalesce(length(new_full_address) > 255, false) = false),
rejected AS (SELECT * FROM winners WHERE coalesce(length(new_full_address) > 255, false))"""

ELIGIBLE_CHANGES_SQL = f"""WITH {WINNERS_CTE}
SELECT clientid, addressid, ncoa_mtype, new_add1, new_add2, new_city, new_state, new_zip,
       new_zip4, new_full_address, purpose, full_address AS old_full_address, company, feed_rows
FROM winners"""

REJECTED_CHANGES_SQL = f"""WITH {WINNERS_CTE}
SELECT clientid, addressid, ['full_address_too_long'] AS reasons, new_full_address FROM rejected"""

ADDRESS_CHANGES_SQL = f"""WITH {WINNERS_CTE}
SELECT clientid AS id, addressid AS address_num, purpose, ncoa_mtype,
       full_address AS old_full_address, new_full_address, new_zip_text AS new_zip,
       coalesce(upper(rtrim(purpose)) = 'MAIN', false) AS is_main
FROM accepted"""

UPDATED_ADDRESSES_SQL = f"""WITH {WINNERS_CTE}
SELECT a.address_num, a.id, a.purpose,
  CASE WHEN c.addressid IS NULL THEN a.address_1 ELSE c.new_add1 END AS address_1,
  CASE WHEN c.addressid IS NULL THEN a.address_2 ELSE coalesce(c.new_add2, '') END AS address_2,
  CASE WHEN c.addressid IS NULL THEN a.city ELSE c.new_city END AS city,
  CASE WHEN c.addressid IS NULL THEN a.state_province ELSE c.new_state END AS state_province,
  CASE WHEN c.addressid IS NULL THEN a.zip ELSE c.new_zip_text END AS zip,
  a.country,
  CASE WHEN c.addressid IS NULL THEN a.full_address ELSE c.new_full_address END AS full_address,
  CASE WHEN c.addressid IS NULL THEN a.mail_code ELSE '' END AS mail_code,
  CASE WHEN c.addressid IS NULL THEN a.last_updated ELSE TIMESTAMP '2024-01-16 00:00:00' END
    AS last_updated
FROM member_addresses a LEFT JOIN accepted c ON c.addressid = a.address_num"""

MEMBER_CHANGES_CTE = f"""WITH {WINNERS_CTE},
chapters AS (
  SELECT DISTINCT upper(rtrim(product_minor)) AS chapter FROM products
  WHERE upper(rtrim(product_major)) = 'CHAPT' AND product_minor IS NOT NULL),
main AS (
  SELECT clientid AS id,
         arg_max(new_full_address, addressid) AS n_block, arg_max(new_city, addressid) AS n_city,
         arg_max(new_state, addressid) AS n_state, arg_max(new_zip_text, addressid) AS n_zip,
         bool_or(coalesce(upper(rtrim(ncoa_mtype)) = 'I', false)) AS reset_move
  FROM accepted WHERE upper(rtrim(purpose)) = 'MAIN' GROUP BY clientid),
offices AS (SELECT DISTINCT id FROM member_addresses WHERE upper(rtrim(purpose)) = 'OFFICE'),
updated AS (
  SELECT m.id, m.title,
    CASE WHEN blank THEN '' ELSE m.company END AS company,
    CASE WHEN blank THEN '' ELSE m.company_sort END AS company_sort,
    m.company_record,
    CASE WHEN hit THEN n_block ELSE m.full_address END AS full_address,
    CASE WHEN hit THEN n_city ELSE m.city END AS city,
    CASE WHEN hit THEN n_state ELSE m.state_province END AS state_province,
    CASE WHEN hit THEN n_zip ELSE m.zip END AS zip,
    CASE WHEN hit THEN (CASE WHEN upper(rtrim(n_state)) IN (SELECT chapter FROM chapters)
                             THEN n_state ELSE '' END)
         ELSE m.chapter END AS chapter,
    CASE WHEN hit THEN TIMESTAMP '2024-01-16 00:00:00' ELSE m.last_updated END AS last_updated,
    CASE WHEN hit THEN 'NCOA' ELSE m.updated_by END AS updated_by,
    m.company AS old_company
  FROM (
    SELECT m.*, x.id IS NOT NULL AS hit, x.n_block, x.n_city, x.n_state, x.n_zip,
           coalesce(x.reset_move AND m.company_record = 0
                    AND m.id NOT IN (SELECT id FROM offices), false) AS blank
    FROM members m LEFT JOIN main x ON x.id = m.id) m
)"""

UPDATED_MEMBERS_SQL = f"""{MEMBER_CHANGES_CTE}
SELECT * EXCLUDE (old_company) FROM updated"""

COMPANY_CHANGE_LOG_SQL = f"""{MEMBER_CHANGES_CTE}
SELECT TIMESTAMP '2024-01-16 00:00:00' AS date_time, 'Change' AS log_type, 'Change' AS sub_type,
       'NCOA' AS user_id, id, 'Name.Company: ' || old_company || ' -> ' || company AS log_text
FROM updated
WHERE old_company IS NOT NULL AND company IS NOT NULL AND rtrim(old_company) <> rtrim(company)"""

FEED_STATUS_UPDATE_SQL = f"""WITH {WINNERS_CTE}
SELECT f.clientid, f.addressid, f.ncoa_mtype, f.new_add1, f.new_add2, f.new_city, f.new_state,
       f.new_zip, f.new_zip4,
       CASE WHEN EXISTS (SELECT 1 FROM accepted c WHERE c.clientid = f.clientid
                         AND c.addressid = f.addressid) THEN 1 ELSE f.status END AS status
FROM ncoa_feed f"""

NIXIE_ARCHIVE_SQL = f"""WITH {WINNERS_CTE}
SELECT clientid AS id, address_1, address_2, city, state_province, zip, country, full_address,
       'Change of Address' AS postal_changes, '' AS status_changes, '' AS requests,
       '' AS data_issues, '' AS source, TIMESTAMP '2024-01-16 00:00:00' AS date_time,
       'NCOA' AS entered_by
FROM accepted"""

ADDRESS_CHANGE_LOG_SQL = f"""WITH {WINNERS_CTE}
SELECT TIMESTAMP '2024-01-16 00:00:00' AS date_time, 'Change' AS log_type, 'Change' AS sub_type,
       'NCOA' AS user_id, clientid AS id,
       purpose || ', ' || full_address || ' -> ' || new_full_address AS log_text
FROM accepted
UNION ALL
SELECT TIMESTAMP '2024-01-16 00:00:00', 'Change', 'Delete', 'NCOA', clientid,
       'Nixie, ' || purpose || ', ' || full_address
FROM accepted"""

FORMATTED_FEED_ADDRESSES_SQL = f"""WITH {FEED_BLOCK_CTE}
SELECT clientid, addressid, new_full_address, new_zip_text AS new_zip FROM feed_block"""

FEED_ROW_CHECKS_SQL = """
WITH j AS (
  SELECT f.clientid, f.addressid, f.new_add1, f.new_city, f.new_state, f.new_zip, f.status,
         m.id IS NOT NULL AS has_member, m.title,
         a.address_num IS NOT NULL AS has_address, a.last_updated,
         fl.id IS NOT NULL AS has_flags, fl.bookstore
  FROM ncoa_feed f
  LEFT JOIN members m ON m.id = f.clientid
  LEFT JOIN member_addresses a ON a.address_num = f.addressid AND a.id = f.clientid
  LEFT JOIN member_flags fl ON fl.id = f.clientid),
c AS (
  SELECT clientid, addressid, has_member, has_address, has_flags,
    coalesce(has_member AND title IS NOT NULL AND upper(rtrim(title)) <> 'SWETS'
             AND NOT starts_with(upper(title), 'EXHIBIT')
             AND NOT starts_with(upper(title), 'DISTRIBUTOR'), false) AS title_ok,
    coalesce(has_address AND (last_updated IS NULL
                              OR last_updated < TIMESTAMP '2024-01-15 00:00:00'), false)
      AS address_not_updated,
    rtrim(coalesce(new_add1, '')) <> '' AND rtrim(coalesce(new_city, '')) <> ''
      AND rtrim(coalesce(new_state, '')) <> '' AND rtrim(coalesce(new_zip, '')) <> ''
      AS fields_nonblank,
    coalesce(bookstore = 0, false) AS bookstore_clear,
    coalesce(status = 0, false) AS pending,
    coalesce(clientid NOT IN ('22218'), false) AS not_denied
  FROM j)
SELECT *, has_member AND has_address AND has_flags AND title_ok AND address_not_updated
          AND fields_nonblank AND bookstore_clear AND pending AND not_denied AS eligible
FROM c"""

NCOA_STATUS_COUNTS_SQL = "SELECT status, count(*) AS rows FROM ncoa_feed GROUP BY status"

NCOA_STATUS_BY_CLIENT_SQL = """
SELECT clientid, status, count(*) AS rows FROM ncoa_feed GROUP BY clientid, status"""

FEED_STATUS_RESET_SQL = """
SELECT clientid, addressid, ncoa_mtype, new_add1, new_add2, new_city, new_state, new_zip,
       new_zip4, CASE WHEN status = 1 THEN 0 ELSE status END AS status
FROM ncoa_feed"""

DUPLICATE_FEED_KEYS_SQL = """
WITH d AS (
  SELECT clientid, addressid, count(*) AS n, count(*) FILTER (WHERE status = 0) AS pending
  FROM ncoa_feed GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT clientid, addressid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(pending) AS BIGINT) AS pending_rows
FROM d GROUP BY clientid, addressid HAVING sum(n) > 1""".replace(
    "ALL_COLUMNS_PLACEHOLDER", ", ".join(columns_of("ncoa_feed")))

CHAPTER_CODES_SQL = """
SELECT upper(rtrim(product_minor)) AS chapter, count(*) AS products FROM products
WHERE upper(rtrim(product_major)) = 'CHAPT' AND product_minor IS NOT NULL GROUP BY 1"""

FEED_CHECK_FAILURES_SQL = f"""
WITH r AS ({FEED_ROW_CHECKS_SQL}),
u AS (
  SELECT unnest(['{"', '".join(CHECK_NAMES)}']) AS check_name,
         unnest([{", ".join(CHECK_NAMES)}]) AS passed,
         {" + ".join(f"CASE WHEN {c} THEN 0 ELSE 1 END" for c in CHECK_NAMES)} AS failed
  FROM r)
SELECT check_name, count(*) FILTER (WHERE NOT passed) AS failing_rows,
       count(*) FILTER (WHERE NOT passed AND failed = 1) AS sole_failure_rows
FROM u GROUP BY check_name"""

MAIN_ADDRESSES_CTE = """
main AS (
  SELECT id, count(*) AS main_addresses, max(address_num) AS address_num
  FROM member_addresses WHERE upper(rtrim(purpose)) = 'MAIN' GROUP BY id),
main_block AS (
  SELECT m.id, m.main_addresses, m.address_num, a.full_address
  FROM main m JOIN member_addresses a ON a.address_num = m.address_num)"""

STALE_MEMBER_ADDRESSES_SQL = f"""WITH {MAIN_ADDRESSES_CTE}
SELECT n.id, n.full_address AS member_full_address, b.address_num AS main_address_num,
       b.full_address AS main_full_address
FROM members n JOIN main_block b ON b.id = n.id
WHERE n.full_address IS DISTINCT FROM b.full_address"""

DUPLICATE_MAIN_ADDRESSES_SQL = f"""WITH {MAIN_ADDRESSES_CTE}
SELECT id, main_addresses, address_num AS kept_address_num FROM main_block
WHERE main_addresses > 1"""
