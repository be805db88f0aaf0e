"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pvlake.functions.time import timestamp_utc_date, utc_date
from pvlake.operators import totals as TT
from pvlake.plans import analytics as A
from pvlake.plans.lake import decoded_topics


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_active_devices_within_five_percent(spark, tables_dir):
    rows = decoded_topics(spark, tables_dir, ("raw_data",), "readings").filter(F.col("reason").isNull())
    exact = {r.day: r.n for r in rows.groupBy(utc_date("collection_time").alias("day")).agg(
        F.count_distinct("device_sn").alias("n")).collect()}
    got = {r.day: r.active_devices for r in A.approx_active_devices(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_lag_percentile_ranks(spark, tables_dir):
    rows = decoded_topics(spark, tables_dir, ("raw_data",), "readings").filter(F.col("reason").isNull()).select(
        timestamp_utc_date("published_at").alias("day"),
        (F.unix_seconds("published_at") - F.col("collection_time")).alias("delay")).collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.day].append(float(r.delay))
    for r in A.topic_lag_percentiles(spark, tables_dir).collect():
        assert r.messages == len(by_day[r.day])
        for q, v in ((0.5, r.p50_delay), (0.95, r.p95_delay), (0.99, r.p99_delay)):
            assert _rank_ok(by_day[r.day], q, v), (r.day, q)


def test_yield_percentile_ranks(spark, tables_dir):
    fleet = spark.read.parquet(f"{tables_dir}/fleet.parquet")
    totals = spark.read.parquet(f"{tables_dir}/lake_totals.parquet")
    rows = TT.specific_yield(totals, fleet, 2).select(utc_date("collection_time").alias("day"), "yield").collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[r.day].append(r["yield"])
    for r in A.daily_yield_percentiles(spark, tables_dir).collect():
        assert r.devices == len(by_day[r.day])
        for q, v in ((0.1, r.p10_yield), (0.5, r.p50_yield), (0.9, r.p90_yield)):
            assert _rank_ok(by_day[r.day], q, v), (r.day, q)
