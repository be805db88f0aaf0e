"""Loads write and read only what they touch, keep the order of arrival and count every message.  Rows are made up."""

from __future__ import annotations

import json
import os
import time
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F
from snapshot_oracle import classify as classify_snapshot

from pvlake.catalog import DEFAULT_CATALOG as CAT
from pvlake.catalog import READING_KEY, readings_schema
from pvlake.operators import topics as TP
from pvlake.operators.keyed import rows_to_sync
from pvlake.plans import ingest, lake
from pvlake.session import shared_dir
from pvlake.sinks import tables as TB
from pvlake.sources.landed import kafka_records, read_responses
from pvlake.sources.snapshot_stream import snapshot_source

DAY, JULY = 86400, 1782864000  # 2026-07-01, midnight UTC


@pytest.fixture
def folder(spark):
    return f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"


def _readings(spark, rows):
    base = spark.createDataFrame(rows, "device_sn string, collection_time long, total_active_production double")
    return base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in readings_schema().fields])


def _values(frame):
    return sorted(((r["device_sn"], r["collection_time"], r["total_active_production"]) for r in frame.collect()), key=repr)


def test_a_load_writes_only_the_days_it_touches(spark, folder):
    before = [("A", JULY, 1.0), ("A", JULY + DAY, 1.0), ("B", JULY + DAY, 1.0), (None, None, 7.0), (None, JULY + DAY, 8.0)]
    after = TB.upsert_snapshot(_readings(spark, before), _readings(spark, [("A", JULY + DAY, 2.0), ("C", JULY + 5 * DAY, 3.0)]), folder, readings_schema(),
                               TB.READINGS_PARTITIONS, READING_KEY)
    assert _values(after) == sorted([before[0], *before[2:], ("A", JULY + DAY, 2.0), ("C", JULY + 5 * DAY, 3.0)], key=repr)
    assert {d for d in os.listdir(folder) if "=" in d} == {"lake_day=2026-07-02", "lake_day=2026-07-06"}


@pytest.mark.parametrize(("job", "topics", "name"), [(lake.backfill_intraday, ["h1_data"], "lake_readings"),
                                                     (lake.backfill_period_totals, ["h2_data", "h3_data", "h4_data"], "lake_totals")])
def test_backfills_replace_keys_of_their_topics(spark, data_root, job, topics, name):
    tables_dir = os.path.join(data_root, "odd")
    kind, key = ("readings", READING_KEY) if name == "lake_readings" else ("totals", ["device_sn", "granularity", "collection_time"])
    newest = {}
    records = TP.decode_messages(TP.read_topics(spark.read.parquet(f"{tables_dir}/topic_records.parquet"), *topics), CAT, kind)
    for r in TP.lake_rows(records, CAT, kind).collect():
        k = tuple(r[c] for c in key)
        if k not in newest or r["seq"] > newest[k]["seq"]:
            newest[k] = r
    old = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    kept = [tuple(r) for r in old.collect() if tuple(r[c] for c in key) not in newest]
    assert sorted(map(repr, map(tuple, job(spark, tables_dir).select(*old.columns).collect()))) == sorted(map(repr, [*kept, *[tuple(r[c] for c in old.columns) for r in newest.values()]]))


def test_a_sync_reads_no_day_before_its_mark(spark, folder):
    schema = readings_schema()
    TB.write_table(_readings(spark, [("A", JULY + d * DAY, 1.0) for d in range(5)]), folder, schema, TB.READINGS_PARTITIONS)
    stored = TB.read_table(spark, folder, schema, TB.READINGS_PARTITIONS, keep_parts=True)
    served = _readings(spark, [("A", JULY + 3 * DAY, 1.0)])
    rows = rows_to_sync(stored, served, READING_KEY, JULY + 2 * DAY + 5)
    filters = rows._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "lake_day" in filters and ">=" in filters
    assert [r["collection_time"] for r in rows.collect()] == [JULY + 4 * DAY] and set(rows.columns) == {"time", *schema.names}


def test_the_later_kafka_message_wins_where_offsets_gain_a_digit(spark):
    good = {"device_sn": "A", "device_type": "INVERTER", "device_state": 1, "collection_time": JULY}
    raw = [("raw_data", 0, offset, "A", json.dumps({**good, "rated_power": float(offset)})) for offset in (999_999, 1_000_000, 999_998)]
    frame = spark.createDataFrame(raw, "topic string, partition int, offset long, key string, value string").withColumn("timestamp", F.timestamp_seconds(F.lit(JULY)))
    rows = lake.latest_rows(TP.decode_messages(kafka_records(frame)), READING_KEY, "readings").collect()
    assert [r["rated_power"] for r in rows] == [1_000_000.0]


def test_text_landings_keep_the_order_in_which_files_arrived(spark, tmp_path):
    for name, lines in (("z.txt", "first\nsecond"), ("a.txt", "third\nfourth")):
        (tmp_path / name).write_text(lines)
        time.sleep(1.1)
    assert [r["body"] for r in read_responses(spark, str(tmp_path), "text").orderBy("seq").collect()] == ["first", "second", "third", "fourth"]


def _history(data_root, spark, name):
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(data_root, name, "history_responses.parquet")).collect()]
    return rows, {m.vendor_key: m.column for m in CAT.realtime}


def test_unknown_points_are_reported_by_place(spark, data_root):
    expected = set()
    for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "poll_responses.parquet")).collect():
        if classify_snapshot(r["body"], CAT.realtime_keys, CAT.required_keys)[0] == "accepted":
            for d, device in enumerate(json.loads(r["body"])["deviceDataList"]):
                expected |= {(r["seq"], d, p, device["deviceSn"], x["key"]) for p, x in enumerate(device["dataList"]) if x["key"] not in CAT.realtime_keys}
    found = ingest.unmapped_keys(spark, os.path.join(data_root, "sf0.01")).select("seq", "device_pos", "point_pos", "device_sn", "vendor_key").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_the_first_poll_is_due_when_an_interval_passes_during_the_start():
    reader = snapshot_source(",".join, [["A", "B"], ["C"]], interval_seconds=1)({}).streamReader(None)
    end = reader.latestOffset()
    time.sleep(1.1)
    assert [p.serials for p in reader.partitions(reader.initialOffset(), end)] == [["A", "B"], ["C"]]
    assert reader.partitions(end, end) == []
