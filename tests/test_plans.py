"""Physical plans: ingestion stays narrow, predicates reach the scans."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pvlake.operators import totals as TT
from pvlake.plans import serving
from pvlake.session import configure


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_device_lookup_pushes_filters(spark, data_root):
    plan = _plan(serving.device_lookup(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(device_sn), EqualTo(device_sn,1770000042)]" in plan


def test_incremental_sync_prunes_both_sides(spark, data_root):
    from pvlake.catalog import READING_KEY
    from pvlake.operators.keyed import rows_to_sync
    d = os.path.join(data_root, "sf0.01")
    lake = spark.read.parquet(f"{d}/lake_readings.parquet")
    served = spark.read.parquet(f"{d}/served_readings.parquet")
    plan = _plan(rows_to_sync(lake, served, READING_KEY, 1785000000))
    assert plan.count("GreaterThan(collection_time,1785000000)") == 2


def test_wide_plans_stay_within_what_the_jvm_compiles(spark):
    assert int(configure(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_weather_and_totals_are_merged_not_held_whole(spark, tmp_path):
    hours = [("S", datetime(2026, 7, 1, h), datetime(2026, 7, 1), 500.0, 100.0, 30.0, 180.0) for h in range(24)]
    weather = spark.createDataFrame(hours, "site_code string, hour_start timestamp, issued_at timestamp, beam_irradiance double, diffuse_irradiance double, "
                                           "sun_elevation double, sun_azimuth double")
    fleet = spark.createDataFrame([("A", "s ")], "device_sn string, site_code string")
    panels = spark.createDataFrame([("A", 1, 400.0, 30.0, 180.0)], "device_sn string, string_no int, peak_power double, tilt double, azimuth double")
    day = int(datetime(2026, 7, 1, tzinfo=timezone.utc).timestamp())
    totals = spark.createDataFrame([("A", 2, day, 5.0)], "device_sn string, granularity int, collection_time long, total_active_production double")
    tables = {"totals": totals, "fleet": fleet, "panels": panels, "weather": weather}
    for name, rows in tables.items():  # files have a known size, so small ones would be broadcast
        rows.write.parquet(f"{tmp_path}/{name}")
    ratio = TT.performance_ratio_monthly(**{name: spark.read.parquet(f"{tmp_path}/{name}") for name in tables})
    plan = _plan(ratio)
    assert "SortMergeJoin [site_code" in plan and "SortMergeJoin [device_sn" in plan
    assert [(r["device_sn"], r["days"], r["production_kwh"]) for r in ratio.collect()] == [("A", 1, 5.0)]
