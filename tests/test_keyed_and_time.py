"""Keyed writes, time conversions and chunk boundaries."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pvlake.functions import time as TM
from pvlake.operators import lifecycle as LC
from pvlake.operators.keyed import insert_if_absent, latest_per_key, upsert

KEY = ["device_sn", "collection_time"]
SCHEMA = "device_sn string, collection_time long, v double, seq long"


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replaces_whole_row_keeps_others_and_null_keys(spark):
    target = spark.createDataFrame([("A", 1, 1.0, 0), ("A", 2, 2.0, 0), (None, None, 9.0, 0), (None, None, 9.0, 0)],
                                   SCHEMA)
    source = spark.createDataFrame([("A", 2, None, 5), ("B", 1, 3.0, 6)], SCHEMA)
    once = upsert(target, source, KEY)
    assert _set(once) == _set(spark.createDataFrame(
        [("A", 1, 1.0, 0), ("A", 2, None, 5), ("B", 1, 3.0, 6), (None, None, 9.0, 0), (None, None, 9.0, 0)], SCHEMA))
    assert _set(upsert(once, source, KEY)) == _set(once)


def test_insert_if_absent_is_first_write_wins_and_idempotent(spark):
    served = spark.createDataFrame([("A", 1, 1.0, 0)], SCHEMA)
    source = spark.createDataFrame([("A", 1, 7.0, 3), ("A", 3, 7.0, 3)], SCHEMA)
    new = insert_if_absent(source, served, KEY)
    assert _set(new) == [("A", 3, 7.0, 3)]
    assert insert_if_absent(source, served.unionByName(new), KEY).count() == 0


def test_latest_per_key_takes_highest_seq_whatever_the_partitioning(spark):
    rows = [("A", 1, float(i), i) for i in range(20)] + [("B", 1, 0.5, 3)]
    for parts in (1, 3, 8):
        df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        assert _set(latest_per_key(df, KEY)) == [("A", 1, 19.0, 19), ("B", 1, 0.5, 3)]


@pytest.mark.parametrize("g, label, epoch", [
    (2, "2026-04-11", 1775865600), (3, "2026-4", 1775001600), (3, "2026-3", 1772323200),
    (3, "2026-03", 1772323200), (4, "2025", 1735689600), (2, "2025-02-30", None), (5, "2026", None),
    (3, "2026-007", None), (2, " 2026-04-11", None),
])
def test_period_labels(spark, g, label, epoch):
    df = spark.createDataFrame([(g, label)], "g int, label string")
    assert df.select(TM.period_to_epoch("g", "label").alias("e")).first().e == epoch


def test_epoch_conversions_do_not_depend_on_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1781234567,), (1793511000,), (1793514600,)], "e long")
        rows = df.select(TM.readable_time("e").alias("t"), TM.utc_date("e").alias("d"),
                         TM.local_hour("e", F.lit("America/New_York")).alias("h"),
                         F.unix_seconds(TM.epoch_to_timestamp("e")).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows[0].t == "2026-06-12 03:22:47" and str(rows[0].d) == "2026-06-12"
    # Two instants an hour apart in the autumn overlap stay distinct and read 01:xx locally.
    assert [r.back for r in rows[1:]] == [1793511000, 1793514600]
    assert [r.h for r in rows[1:]] == [1, 1]


def test_chunk_bounds_and_whole_chunk_retention(spark):
    df = spark.createDataFrame([
        (None, datetime(2026, 7, 8, 23, 59, tzinfo=timezone.utc)),
        (None, datetime(2026, 7, 9, 0, 0, tzinfo=timezone.utc)),
        (3, datetime(2021, 6, 1, tzinfo=timezone.utc)),
        (4, datetime(2006, 3, 1, tzinfo=timezone.utc)),
    ], "granularity int, time timestamp")
    readings = LC.chunk_counts(LC.assign_chunks(df.filter("granularity is null"), "served_readings", False))
    totals = LC.chunk_counts(LC.assign_chunks(df.filter("granularity is not null"), "served_totals", True))
    acts = {(r.table_name, str(r.chunk_start)): r.action
            for r in LC.retention_actions(readings.unionByName(totals)).collect()}
    assert acts[("served_readings", "2026-07-08 00:00:00")] == "drop"
    assert acts[("served_readings", "2026-07-09 00:00:00")] == "keep"
    assert acts[("served_totals", "2021-01-01 00:00:00")] == "keep"
    assert acts[("served_totals", "2000-01-01 00:00:00")] == "keep"
