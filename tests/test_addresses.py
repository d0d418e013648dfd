"""Change of address: the base case, its variations, and a rerun."""

import datetime as dt
import os
import tempfile

import pytest

from tallyframe.plans.addresses import AddressRules, apply_address_changes, run_address_update
from tests.conftest import make_table

BLOCK = "9 New Rd\rApt 2\rReston, VA 20190-1234"


def base_tables(member=None, address=None, feed=None, flags=None, extra_addresses=()):
    m = {"id": "1", "title": "Member", "company": "Acme", "company_sort": "ACME",
         "company_record": 0, "full_address": "1 Old St", "city": "Old", "state_province": "MD",
         "zip": "11111", "chapter": "MD", "updated_by": "X"}
    a = {"address_num": 10, "id": "1", "purpose": "MAIN", "address_1": "1 Old St",
         "address_2": None, "city": "Old", "state_province": "MD", "zip": "11111",
         "country": "US", "full_address": "1 Old St", "mail_code": "M", "last_updated": None}
    f = {"clientid": "1", "addressid": 10, "ncoa_mtype": "I", "new_add1": "9 New Rd",
         "new_add2": "Apt 2", "new_city": "Reston", "new_state": "VA", "new_zip": "20190",
         "new_zip4": "1234", "status": 0}
    fl = {"id": "1", "bookstore": 0}
    m.update(member or {})
    a.update(address or {})
    f.update(feed or {})
    fl.update(flags or {})
    return m, [a, *extra_addresses], [f], [fl]


def run(spark, tables, feed_rows=None, flag_rows=None):
    m, addresses, feed, flags = tables
    products = [{"product_code": "C1", "product_major": "CHAPT", "product_minor": "VA"},
                {"product_code": "B1", "product_major": "BOOK", "product_minor": "MD"}]
    return apply_address_changes(
        make_table(spark, "ncoa_feed", feed_rows if feed_rows is not None else feed),
        make_table(spark, "members", [m]),
        make_table(spark, "member_addresses", addresses),
        make_table(spark, "member_flags", flag_rows if flag_rows is not None else flags),
        make_table(spark, "products", products))


def test_base_case(spark):
    out = run(spark, base_tables())
    member = out.members.first()
    assert (member.full_address, member.chapter, member.company, member.company_sort,
            member.updated_by) == (BLOCK, "VA", "", "", "NCOA")
    assert member.last_updated == dt.datetime(2024, 1, 16)
    address = out.addresses.first()
    assert (address.address_1, address.address_2, address.city, address.zip,
            address.full_address, address.mail_code, address.country) == \
        ("9 New Rd", "Apt 2", "Reston", "20190-1234", BLOCK, "", "US")
    assert out.feed.first().status == 1
    assert out.archive.count() == 1
    logs = sorted(r.log_text for r in out.address_log.unionByName(out.company_log).collect())
    assert logs == sorted([f"MAIN, 1 Old St -> {BLOCK}", "Nixie, MAIN, 1 Old St",
                           "Name.Company: Acme -> "])
    assert out.rejected.count() == 0


def test_blank_second_line_and_suffix(spark):
    out = run(spark, base_tables(feed={"new_add2": " ", "new_zip4": None}))
    assert out.addresses.first().full_address == "9 New Rd\rReston, VA 20190"


@pytest.mark.parametrize("change", [
    {"member": {"title": None}}, {"member": {"title": "SWETS "}},
    {"member": {"title": "Exhibit only"}}, {"member": {"title": "Distributor East"}},
    {"address": {"last_updated": dt.datetime(2024, 1, 15)}},
    {"feed": {"new_city": "  "}}, {"feed": {"new_city": None}}, {"feed": {"new_city": ""}},
    {"flags": {"bookstore": 1}}, {"flags": {"bookstore": None}}, {"feed": {"status": 1}},
    {"member": {"id": "22218"}, "address": {"id": "22218"}, "feed": {"clientid": "22218"},
     "flags": {"id": "22218"}},
])
def test_ineligible_changes_nothing(spark, change):
    out = run(spark, base_tables(**change))
    assert out.accepted.count() == 0
    assert out.members.first().updated_by == "X"
    assert out.feed.first().status == change.get("feed", {}).get("status", 0)


def test_no_attribute_row_changes_nothing(spark):
    out = run(spark, base_tables(), flag_rows=[])
    assert out.accepted.count() == 0


def test_non_main_address_leaves_member(spark):
    out = run(spark, base_tables(address={"purpose": "HOME"}))
    assert out.members.first().updated_by == "X"
    assert out.address_log.count() == 2 and out.company_log.count() == 0
    assert out.addresses.first().full_address == BLOCK


@pytest.mark.parametrize("change", [
    {"feed": {"ncoa_mtype": "F"}}, {"member": {"company_record": 1}},
    {"extra_addresses": [{"address_num": 11, "id": "1", "purpose": "OFFICE "}]},
])
def test_company_kept(spark, change):
    out = run(spark, base_tables(**change))
    assert out.members.first().company == "Acme"
    assert out.company_log.count() == 0 and out.address_log.count() == 2


def test_null_company_becomes_blank_without_log(spark):
    out = run(spark, base_tables(member={"company": None}))
    assert out.members.first().company == ""
    assert out.company_log.count() == 0


def test_state_that_is_not_a_chapter(spark):
    out = run(spark, base_tables(feed={"new_state": "MD"}))
    assert out.members.first().chapter == ""


def test_null_old_block_gives_null_log_text(spark):
    out = run(spark, base_tables(address={"full_address": None}))
    assert [r.log_text for r in out.address_log.collect()] == [None, None]


def test_two_rows_for_one_key(spark):
    m, addresses, feed, flags = base_tables()
    second = dict(feed[0], new_add1="8 Other Rd")
    out = run(spark, (m, addresses, feed, flags), feed_rows=[feed[0], second])
    assert out.accepted.count() == 1
    assert out.addresses.first().address_1 == "8 Other Rd"
    assert out.address_log.count() == 2
    assert [r.status for r in out.feed.collect()] == [1, 1]


def test_failed_validation_is_rejected_and_stays_pending(spark):
    out = run(spark, base_tables(feed={"new_add1": "x" * 300}))
    assert out.accepted.count() == 0
    rejected = out.rejected.first()
    assert rejected.reasons == ["full_address_too_long"]
    assert out.feed.first().status == 0
    assert out.addresses.first().full_address == "1 Old St"


def test_rerun_on_outputs_accepts_nothing(spark, sf001):
    from tallyframe.plans.addresses import address_tables

    tables = address_tables(spark, sf001)
    out_dir = tempfile.mkdtemp(prefix="address-run-")
    first = run_address_update(spark, tables, out_dir)
    assert first["accepted"] > 0
    again = dict(tables)
    for name in ("members", "member_addresses", "ncoa_feed"):
        again[name] = spark.read.parquet(os.path.join(first["snapshots"], f"{name}.parquet"))
    second = apply_address_changes(again["ncoa_feed"], again["members"],
                                   again["member_addresses"], again["member_flags"],
                                   again["products"], AddressRules())
    assert second.accepted.count() == 0
    assert second.rejected.count() == first["rejected"]


def test_accepted_and_rejected_partition_the_winners(spark, sf001):
    from tallyframe.plans.addresses import address_tables, eligible_winners

    t = address_tables(spark, sf001)
    winners = eligible_winners(t["ncoa_feed"], t["members"], t["member_addresses"],
                               t["member_flags"])
    out = apply_address_changes(t["ncoa_feed"], t["members"], t["member_addresses"],
                                t["member_flags"], t["products"])
    keys = lambda df: {(r.clientid, r.addressid) for r in df.select("clientid", "addressid").collect()}
    accepted, rejected = keys(out.accepted), keys(out.rejected)
    assert not accepted & rejected
    assert accepted | rejected == keys(winners)


def test_a_stopped_run_is_completed_and_logs_grow_by_run(spark, sf001, monkeypatch):
    import pytest

    from tallyframe.plans import addresses

    tables, out_dir = addresses.address_tables(spark, sf001), tempfile.mkdtemp(prefix="address-retry-")
    early = AddressRules(as_of="2022-01-15", run_ts="2022-01-16 00:00:00")
    write, done = addresses.write_once, []

    def stops_after_four(df, path):
        if len(done) == 4:
            raise OSError("made-up failure for the test")
        done.append(write(df, path))

    monkeypatch.setattr(addresses, "write_once", stops_after_four)
    with pytest.raises(OSError):
        run_address_update(spark, tables, out_dir, early)
    monkeypatch.undo()
    first = run_address_update(spark, tables, out_dir, early)
    with pytest.raises(ValueError, match="finished"):
        run_address_update(spark, tables, out_dir, early)
    for name in ("members", "member_addresses", "ncoa_feed"):
        tables[name] = spark.read.parquet(f"{first['snapshots']}/{name}.parquet")
    second = run_address_update(spark, tables, out_dir)
    archive = spark.read.parquet(f"{out_dir}/nixie.parquet").groupBy("run").count().collect()
    assert sorted(r["count"] for r in archive) == sorted([first["accepted"], second["accepted"]])
