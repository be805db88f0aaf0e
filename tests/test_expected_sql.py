"""Each query with a DuckDB statement of its result matches it on the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from pvlake.plans import analytics, expected_sql, lake, serving

QUERIES = {
    "latest_readings": analytics.latest_readings,
    "latest_period_totals": analytics.latest_period_totals,
    "device_lookup": serving.device_lookup,
    "top_devices_per_site_month": analytics.top_devices_per_site_month,
    "performance_ratio_monthly": analytics.performance_ratio_monthly,
    "refetch_lost_messages": lake.refetch_lost_messages,
    "yield_degradation_trend": analytics.yield_degradation_trend,
    "peer_yield_outliers": analytics.peer_yield_outliers,
    "string_imbalance": analytics.string_imbalance,
    "high_water_marks": serving.high_water_marks,
    "fleet_daily_production": analytics.fleet_daily_production,
    "site_monthly_production": analytics.site_monthly_production,
    "reconcile_monthly_vs_daily": analytics.reconcile_monthly_vs_daily,
    "reconcile_daily_vs_intraday": analytics.reconcile_daily_vs_intraday,
    "capacity_factor_monthly": analytics.capacity_factor_monthly,
    "self_consumption_ratio": analytics.self_consumption_ratio,
    "rolling_7day_production": analytics.rolling_7day_production,
    "year_over_year_monthly": analytics.year_over_year_monthly,
    "peak_power_per_day": analytics.peak_power_per_day,
    "inverter_efficiency_daily": analytics.inverter_efficiency_daily,
    "clipping_share": analytics.clipping_share,
    "grid_frequency_excursions": analytics.grid_frequency_excursions,
    "serving_key_audit": serving.serving_key_audit,
    "device_freshness": analytics.device_freshness,
    "reporting_gaps": analytics.reporting_gaps,
    "serving_time_chunks": serving.serving_time_chunks,
    "apply_retention": serving.apply_retention,
    "compact_cold_chunks": serving.compact_cold_chunks,
    "served_totals_drift": serving.served_totals_drift,
    "peer_energy_loss_monthly": analytics.peer_energy_loss_monthly,
    "rollup_expiring_readings": serving.rollup_expiring_readings,
    "refresh_served_totals_keys": serving.refresh_served_totals,
    "sync_readings_keys": serving.sync_readings,
    "sync_totals_keys": serving.sync_totals,
    "full_resync_readings_keys": serving.full_resync_readings,
}
TABLES = ["fleet", "metric_catalog", "lake_readings", "lake_totals", "served_readings", "served_totals",
          "topic_records", "poll_responses", "history_responses", "backfill_cursors",
          "panel_arrays", "site_weather", "keyed_messages"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(expected_sql.statements()))
def test_query_matches_statement(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cursor = con.execute(expected_sql.statements()[name])
    cols = [d[0] for d in cursor.description]
    expected = _rows(cursor.fetchall())
    got = QUERIES[name](spark, tables_dir).select(*cols).collect()
    assert _rows(got) == expected
