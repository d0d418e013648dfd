"""Successive address runs: a lasting, ordered log and the history of each address."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.indexing import ordered_index
from tallyframe.plans import addresses
from tallyframe.plans.addresses import LOG_COLUMNS, YEARLY_RUNS, address_history, address_tables, apply_address_changes, member_log, run_address_updates
from tests.conftest import rows_of


def by_hand(tables):
    """The log rows and the superseded addresses of three runs, sorted and numbered in Python."""
    log, replaced = [], []
    for rules in YEARLY_RUNS:
        run = apply_address_changes(*(tables[n] for n in ("ncoa_feed", "members", "member_addresses", "member_flags", "products")), rules,
                                    materialise=lambda df: df.checkpoint())
        rows = [(r.id, 0, r.addressid, r.sub_type, r) for r in addresses.address_log_rows(run.accepted, rules, "addressid").collect()]
        rows += [(r.id, 1, 0, r.sub_type, r) for r in run.company_log.collect()]
        log += [tuple(r[c] for c in LOG_COLUMNS) for *_, r in sorted(rows, key=lambda x: (x[0].encode(), *x[1:4]))]
        replaced += [(r.addressid, r.full_address, rules.run_ts) for r in run.accepted.collect()]
        tables = tables | {"ncoa_feed": run.feed.checkpoint(), "members": run.members.checkpoint(), "member_addresses": run.addresses.checkpoint()}
    return log, replaced, tables["member_addresses"]


@pytest.mark.parametrize("folder", ["odd"])
def test_log_and_history_of_three_runs(spark, folder, request):
    base = request.getfixturevalue(folder)
    log, replaced, last = by_hand(address_tables(spark, base))
    got = sorted(tuple(r) for r in member_log(spark, base).collect())
    assert got == [(i, *row) for i, row in enumerate(log, 1)]
    assert len({row[0] for row in log}) == 3
    history = address_history(spark, base).checkpoint()
    old = history.where("valid_to is not null").select("address_num", "full_address", F.col("valid_to").cast("string"))
    assert rows_of(old.collect()) == rows_of(replaced)
    columns = ["address_num", "id", "purpose", *addresses.ADDRESS_FIELDS]
    assert rows_of(history.where("valid_to is null").select(*columns, "valid_from").collect()) == rows_of(last.select(*columns, "last_updated").collect())
    versions = history.groupBy("address_num").agg(F.sort_array(F.collect_list("version")).alias("v")).collect()
    assert all(r.v == list(range(1, len(r.v) + 1)) for r in versions)


def test_a_stopped_chain_goes_on_where_it_stopped(spark, sf001, monkeypatch):
    tables, write = address_tables(spark, sf001), addresses.write_once
    out_dir, done = tempfile.mkdtemp(prefix="address-chain-"), []

    def stops(df, path):
        if len(done) == 14:  # in the second run, after its log
            raise OSError("made-up failure for the test")
        done.append(write(df, path))

    monkeypatch.setattr(addresses, "write_once", stops)
    with pytest.raises(OSError):
        run_address_updates(spark, tables, out_dir, YEARLY_RUNS)
    monkeypatch.undo()
    run_address_updates(spark, tables, out_dir, YEARLY_RUNS)
    log = spark.read.parquet(f"{out_dir}/name_log.parquet").select("seq", *LOG_COLUMNS)
    assert rows_of(log.collect()) == rows_of(member_log(spark, sf001).collect())


def test_numbers_follow_a_total_order_over_many_tasks(spark):
    rows = spark.range(5000).select((F.xxhash64("id") % 100000).alias("a"), "id").repartition(7)
    got = ordered_index(rows, ["a", "id"], "n", 10).collect()
    assert [r.n for r in sorted(got, key=lambda r: (r.a, r.id))] == list(range(10, 5010))
    assert ordered_index(rows.limit(0), ["a"]).count() == 0
