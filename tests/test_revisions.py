"""Versions of period totals, refreshed serving totals, and cursors that pass periods which keep failing."""

from __future__ import annotations

from pvlake.catalog import TOTALS_KEY
from pvlake.operators.keyed import revisions
from pvlake.plans import lake, serving


def test_revisions_start_where_values_change(spark):
    rows = spark.createDataFrame(
        [("a", 1, 5.0, 10), ("a", 2, 5.0, 20), ("a", 3, None, 30), ("a", 4, None, 40), ("a", 5, 5.0, 50), ("b", 6, None, 60)],
        "k string, seq long, kwh double, published_at long")
    got = {tuple(r) for r in revisions(rows, ["k"], ["kwh"]).collect()}
    assert got == {("a", 1, 1, 5.0, 10, 30), ("a", 2, 3, None, 30, 50), ("a", 3, 5, 5.0, 50, None), ("b", 1, 6, None, 60, None)}


def test_last_revision_is_the_rebuilt_total(spark, odd):
    last = lake.period_total_revisions(spark, odd).filter("valid_to is null")
    rebuilt = lake.rebuild_totals_from_topics(spark, odd)
    cols = [*TOTALS_KEY, "total_active_production", "total_grid_feed_in", "total_consumption", "total_energy_purchased"]
    a, b = last.select(*cols), rebuilt.select(*cols)
    assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refreshed_totals_keep_no_smaller_figure(spark, sf001):
    refreshed = serving.refresh_served_totals(spark, sf001)
    assert refreshed.count() == refreshed.select(*TOTALS_KEY).distinct().count()
    frozen = serving.served_totals_drift(spark, sf001).filter("status = 'frozen'").join(refreshed, TOTALS_KEY)
    recent = frozen.filter("time >= '2026-01-01'")
    assert recent.count() > 0 and recent.filter("total_active_production < lake_kwh").isEmpty()
