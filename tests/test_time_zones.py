"""Stored times carry no zone, so results must not depend on the session's."""

import pytest

from tallyframe.plans import activity, addresses, audit, ingest, quotes, workbooks

QUERIES = [activity.order_activity_ranges, addresses.eligible_changes, audit.audit_hits_by_day,
           ingest.processed_stems, ingest.month_spine, quotes.portfolio_quotes, workbooks.object_events]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_results_are_the_same_in_another_zone(spark, sf001, query):
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            frame = query(spark, sf001)
            found.append(sorted(map(str, frame.selectExpr(*[f"cast(`{c}` as string)" for c in frame.columns if c != "event_time"]).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0]
