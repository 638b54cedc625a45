"""Buyers of ended products and revised retention rates, worked out by hand. All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from skupulse.operators import exits, revisions
from tests.test_fixtures import admin, raw_frame  # fixtures

__all__ = ["admin"]


def test_buyers_who_stay_after_a_product_ends(spark):
    end = dt.date(2010, 5, 1)
    visits = [("GONE", "left", 0), ("GONE", "left", -5), ("GONE", "last day", -89), ("KEPT", "last day", 90),
              ("GONE", "too late", -3), ("KEPT", "too late", 91), ("GONE", "long ago", -90), ("KEPT", "long ago", 2),
              ("KEPT", "other", -1), ("KEPT", "other", 1), ("KEPT", "other", 1), ("KEPT", "new", 5)]
    rows = [(sku, customer, end + dt.timedelta(days)) for sku, customer, days in visits]
    lines = spark.createDataFrame([*rows, ("NEVER", "left", None)], "sku string, customer_id string, order_date date")
    found = exits.buyers_after_product_exit(lines, last_day=end + dt.timedelta(90)).collect()
    assert [tuple(r) for r in found] == [("GONE", end, 3, 1, 33.3, 4, 2, 50.0)]
    assert exits.buyers_after_product_exit(lines, last_day=end + dt.timedelta(89)).count() == 0


def test_rates_as_published_and_as_known_now(spark, admin):
    def sale(sku, sold, loaded):
        return {"stock_code": sku, "invoice_date": sold, "loaded_at": loaded and dt.datetime(*loaded, tzinfo=dt.timezone.utc)}

    raw = raw_frame(spark, [
        sale("AAAA", "2/3/10", (2010, 2, 4)), sale("AAAA", "3/3/10", (2010, 4, 2)),  # March closes just before
        sale("AAAA", "3/9/10", (2010, 5, 9)), sale("BBBB", "2/3/10", (2010, 3, 1, 23, 59)),
        sale("CCCC", "2/3/10", None), sale("CCCC", "12/3/09", (2009, 12, 4))])
    report = {(r.closing_month, r.month): tuple(r)[2:] for r in revisions.retention_revisions(raw, admin).collect()}
    assert len(report) == sum(range(2, 13))
    assert report["2010-02", "2010-01"] == (0, 0, None, None)
    assert report["2010-03", "2010-03"] == (0, 2, 0.0, 33.3)
    assert report["2010-04", "2010-03"] == report["2010-12", "2010-03"] == (1, 1, 50.0, 33.3)
    assert report["2010-04", "2010-04"] == (0, 1, 0.0, 0.0)
    assert revisions.retention_revisions(raw.limit(0), admin).count() == 0
