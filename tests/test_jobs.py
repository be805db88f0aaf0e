"""Job-level checks: side outputs of ingestion add up."""

from __future__ import annotations

import os

from pvlake.plans import ingest


def test_ingest_snapshots_outputs_add_up(spark, data_root):
    d = os.path.join(data_root, "odd")
    readings = ingest.ingest_snapshots(spark, d)
    run = os.path.dirname(os.path.dirname(readings.inputFiles()[0].replace("file://", "")))
    n = readings.count()
    outcomes = {r.outcome: r["count"] for r in spark.read.parquet(f"{run}/outcomes").collect()}
    assert sum(outcomes.values()) == spark.read.parquet(f"{d}/poll_responses.parquet").count()
    messages = spark.read.json(f"{run}/topics")
    assert messages.filter("topic = 'raw_data'").count() == n
    checks = ingest.validate_snapshots(spark, d).collect()
    rejected_bodies = sum(1 for r in checks if r.outcome == "rejected")
    rejected_devices = sum(r.rejected_devices or 0 for r in checks)
    assert spark.read.parquet(f"{run}/dead_letters").count() == rejected_bodies + rejected_devices
    assert n == sum(r.accepted_devices or 0 for r in checks)
