"""Topic decoding edge cases, and ordered per-device logic against brute force."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pvlake.operators import energy as E
from pvlake.operators import topics as TP

# Messages below are made up for the test.
MESSAGES = [
    (1, "raw_data", json.dumps({"device_sn": "A", "collection_time": 100, "device_state": 1,
                                "total_active_ac_output_power": 5})),
    (2, "raw_data", json.dumps({"device_sn": "A", "collection_time": "100"})),
    (3, "raw_data", '{"device_sn": "A", "collection_time": 1'),
    (4, "raw_data", json.dumps({"device_sn": None, "collection_time": 100})),
    (5, "h1_data", json.dumps({"device_sn": "A", "granularity": 1, "collection_time": "1779012345x"})),
    (6, "h1_data", json.dumps({"device_sn": "A", "granularity": 1, "collection_time": "1779012345",
                               "rated_power": "3000", "extra": 1})),
    (7, "h3_data", json.dumps({"device_sn": "A", "granularity": 2, "collection_time": "2026-7"})),
    (8, "h3_data", json.dumps({"device_sn": "A", "granularity": 3, "collection_time": "2026-7"})),
    (9, "h2_data", json.dumps({"device_sn": "A", "granularity": 2, "collection_time": "2025-02-30"})),
    (10, "raw_data", json.dumps({"device_sn": 42, "collection_time": 100})),
]


def test_decode_reasons_and_types(spark):
    df = spark.createDataFrame(MESSAGES, "seq long, topic string, value string")
    readings = TP.decode_messages(df.filter(F.col("topic").isin("raw_data", "h1_data")), kind="readings")
    totals = TP.decode_messages(df.filter(F.col("topic").startswith("h") & (F.col("topic") != "h1_data")),
                                kind="totals")
    got = {r.seq: r for r in readings.unionByName(totals, allowMissingColumns=True).collect()}
    assert got[1].reason is None and got[1].total_active_ac_output_power == 5.0 and got[1].source == "realtime"
    assert got[2].reason == "bad_time"
    assert got[3].reason == "malformed_json"
    assert got[4].reason == "null_key" and got[10].reason == "null_key"
    assert got[5].reason == "bad_time"
    assert got[6].reason is None and got[6].collection_time == 1779012345 and got[6].rated_power is None
    assert got[7].reason == "bad_granularity"
    assert got[8].reason is None and got[8].collection_time == 1782864000
    assert got[9].reason == "bad_time"


@pytest.fixture(scope="module")
def lake(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "lake_readings.parquet"))


def _pdf(lake, *cols):
    return lake.filter(F.col("device_sn").isNotNull() & F.col("collection_time").isNotNull()).select(*cols).toPandas()


def _unique(spark, lake, schema):
    """One row per key, chosen deterministically, as Spark and pandas frames."""
    cols = [c.split()[0] for c in schema.split(", ")]
    others = [c for c in cols if c not in ("device_sn", "collection_time")]
    unique = (lake.filter(F.col("device_sn").isNotNull() & F.col("collection_time").isNotNull())
              .groupBy("device_sn", "collection_time").agg(F.max(F.struct(*others)).alias("_r"))
              .select("device_sn", "collection_time", *[F.col(f"_r.{c}").alias(c) for c in others]))
    return unique.toPandas(), unique


def test_counter_resets_brute_force(spark, lake):
    pdf, unique = _unique(spark, lake, "device_sn string, collection_time long, total_active_production double")
    pdf = pdf.dropna()
    want = set()
    for sn, g in pdf.sort_values("collection_time").groupby("device_sn"):
        prev = None
        for r in g.itertuples(index=False):
            if prev is not None and r.total_active_production < prev.total_active_production:
                want.add((sn, r.collection_time))
            prev = r
    got = {(r.device_sn, r.collection_time) for r in E.counter_resets(unique).collect()}
    assert got == want and len(pdf) > 100


def test_state_episodes_brute_force(spark, lake):
    pdf, unique = _unique(spark, lake, "device_sn string, collection_time long, device_state int, source string")
    pdf = pdf[(pdf.source == "realtime") & pdf.device_state.notna()]
    want = []
    for sn, g in pdf.sort_values("collection_time").groupby("device_sn"):
        run = None
        for r in g.itertuples(index=False):
            if run and run[1] == r.device_state:
                run[3], run[4] = r.collection_time, run[4] + 1
            else:
                if run:
                    want.append(tuple(run))
                run = [sn, r.device_state, r.collection_time, r.collection_time, 1]
        want.append(tuple(run))
    got = [tuple(r) for r in E.device_state_episodes(unique).collect()]
    assert sorted(got) == sorted(want) and len(want) > 5


def test_interpolation_brute_force(spark, lake):
    pdf = _pdf(lake, "device_sn", "collection_time", "total_active_ac_output_power").dropna()
    pdf = pdf.drop_duplicates(["device_sn", "collection_time"]).reset_index(drop=True)
    unique = spark.createDataFrame(pdf, "device_sn string, collection_time long, total_active_ac_output_power double")
    got = {(r.device_sn, r.grid_time): (r.power_w, r.bracket_seconds)
           for r in E.interpolate_power_grid(unique).collect()}
    checked = 0
    for sn, g in pdf.sort_values("collection_time").groupby("device_sn"):
        if g["collection_time"].duplicated().any():
            continue
        t = g["collection_time"].tolist()
        p = g["total_active_ac_output_power"].tolist()
        for grid in range(-(-t[0] // 300) * 300, t[-1] + 1, 300):
            i = next(k for k in range(len(t)) if t[k] >= grid)
            if t[i] == grid:
                want = (p[i], 0)
            else:
                want = (p[i - 1] + (p[i] - p[i - 1]) * (grid - t[i - 1]) / (t[i] - t[i - 1]), t[i] - t[i - 1])
            have = got[(sn, grid)]
            assert abs(have[0] - want[0]) < 1e-6 and have[1] == want[1]
            checked += 1
    assert checked > 0
    assert isinstance(pdf, pd.DataFrame)
