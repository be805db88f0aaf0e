"""Every message of a load is accounted for, and loading again changes nothing.  Messages are made up."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from pvlake.catalog import READING_KEY, TOTALS_KEY, readings_schema, totals_schema
from pvlake.operators import topics as TP
from pvlake.plans import audit
from pvlake.plans.common import table
from pvlake.sinks import live_tables as LT
from pvlake.sinks import tables as TB

JULY = 1782864000  # 2026-07-01, midnight UTC


def _lake(spark, rows, schema, parts, name):
    frame = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    LT.create(TB.with_partitions(frame, parts), name, list(parts))


def test_each_message_has_one_outcome(spark):
    database = LT.new_database(spark, "test")
    old = {"device_sn": "A", "source": "realtime", "total_active_production": 5.0}
    rows = [old | {"collection_time": JULY}, old | {"collection_time": JULY + 1}, old | {"collection_time": JULY + 2},
            old | {"collection_time": JULY + 2}, old | {"collection_time": JULY + 3}, old | {"collection_time": JULY + 3, "device_state": 9},
            {"source": "realtime"}, {"source": "realtime"}]
    _lake(spark, rows, readings_schema(), TB.READINGS_PARTITIONS, f"{database}.lake_readings")
    _lake(spark, [{"device_sn": "A", "granularity": 2, "collection_time": JULY}], totals_schema(), TB.TOTALS_PARTITIONS, f"{database}.lake_totals")

    def realtime(t, **more):
        return "raw_data", json.dumps({"device_sn": "A", "collection_time": t, "total_active_production": 5.0} | more)

    sent = [realtime(JULY), realtime(JULY + 1, total_active_production=6.0), realtime(JULY + 1, total_active_production=7.0), realtime(JULY + 2),
            realtime(JULY + 3), realtime(JULY + 9), realtime(JULY + 9), realtime(None), ("raw_data", "{"), ("other", "{}"),
            ("h1_data", json.dumps({"device_sn": "A", "collection_time": str(JULY + 9), "granularity": 1})),
            ("h2_data", json.dumps({"device_sn": "A", "collection_time": "2026-07-01", "granularity": 2})),
            ("h2_data", json.dumps({"device_sn": "B", "collection_time": "2026-07-01", "granularity": 2}))]
    at = datetime(2026, 7, 2, 23, 59, tzinfo=timezone.utc)
    records = spark.createDataFrame([(k, topic, at, value) for k, (topic, value) in enumerate(sent)], "seq long, topic string, published_at timestamp, value string")

    day = date(2026, 7, 2)
    found = {tuple(r) for r in audit.load_topics(records, database).collect()}
    assert found == {("raw_data", day, 9, 2, 3, 0, 2, 2), ("h1_data", day, 1, 0, 0, 1, 0, 0), ("h2_data", day, 2, 0, 0, 1, 0, 1)}
    lake = spark.table(f"{database}.lake_readings")
    stored = Counter(tuple(r) for r in lake.select("device_sn", "collection_time", "total_active_production", "source").collect())
    assert stored == Counter([("A", JULY, 5.0, "realtime"), ("A", JULY + 1, 7.0, "realtime"), ("A", JULY + 2, 5.0, "realtime"),
                              ("A", JULY + 3, 5.0, "realtime"), ("A", JULY + 9, None, "backfill"), *[(None, None, None, "realtime")] * 2])
    again = {tuple(r) for r in audit.load_topics(records, database).collect()}
    assert again == {("raw_data", day, 9, 2, 3, 0, 0, 4), ("h1_data", day, 1, 0, 0, 0, 0, 1), ("h2_data", day, 2, 0, 0, 0, 0, 2)}
    assert audit.load_topics(records.limit(0), database).count() == 0


def test_given_tables_are_loaded_whole(spark, odd):
    records = table(spark, odd, "topic_records")
    database = audit.deploy_lake(spark, odd, "test")
    for run in range(2):
        found = audit.load_topics(records, database).collect()
        assert all(r["messages"] == sum(r[o] for o in audit.OUTCOMES) for r in found)
        topics = records.filter(F.col("topic").isin(*audit.READING_TOPICS, *audit.TOTALS_TOPICS))
        assert sum(r["messages"] for r in found) == topics.count()
        assert (sum(r["inserted"] + r["replaced"] for r in found) > 0) == (run == 0)
    for name, key, topics, kind in (("lake_readings", READING_KEY, audit.READING_TOPICS, "readings"), ("lake_totals", TOTALS_KEY, audit.TOTALS_TOPICS, "totals")):
        keys = TP.lake_rows(TP.decode_messages(TP.read_topics(records, *topics), kind=kind), kind=kind).select(*key).distinct()
        assert keys.join(spark.table(f"{database}.{name}"), key).count() == keys.count()
