"""Partition-scoped upserts on shared storage: idempotent, and untouched partitions stay as written."""

from __future__ import annotations

import glob
import os
import uuid

from pyspark.sql import functions as F

from pvlake.catalog import READING_KEY, readings_schema
from pvlake.session import shared_dir
from pvlake.sinks import tables as TB


def _rows(spark, specs):
    schema = readings_schema()
    base = spark.createDataFrame(specs, "device_sn string, collection_time long, rated_power double")
    return base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def _files(path, day):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{path}/lake_day={day}/*.parquet")}


def test_upsert_table_touches_only_its_partitions_and_replays_cleanly(spark):
    path = f"{shared_dir(spark)}/test-lake-{uuid.uuid4().hex[:8]}"
    schema = readings_schema()
    day1, day2 = 1782864000, 1782950400  # 2026-07-01 and 2026-07-02, midnight UTC
    TB.ensure_table(spark, path, schema, TB.READINGS_PARTITIONS)
    TB.upsert_table(spark, path, _rows(spark, [("A", day1 + 10, 1.0), ("A", day2 + 10, 2.0)]), schema,
                    TB.READINGS_PARTITIONS, READING_KEY)
    untouched = _files(path, "2026-07-01")
    batch = _rows(spark, [("A", day2 + 10, 5.0), ("B", day2 + 20, 6.0)])
    for _ in range(2):
        TB.upsert_table(spark, path, batch, schema, TB.READINGS_PARTITIONS, READING_KEY)
        got = sorted((r.device_sn, r.collection_time, r.rated_power)
                     for r in TB.read_table(spark, path, schema, TB.READINGS_PARTITIONS).collect())
        assert got == [("A", day1 + 10, 1.0), ("A", day2 + 10, 5.0), ("B", day2 + 20, 6.0)]
    assert _files(path, "2026-07-01") == untouched


def test_upsert_reads_only_touched_partitions(spark):
    path = f"{shared_dir(spark)}/test-prune-{uuid.uuid4().hex[:8]}"
    schema = readings_schema()
    day1, day2 = 1782864000, 1782950400
    TB.write_table(_rows(spark, [("A", day1 + 10, 1.0), ("A", day2 + 10, 2.0)]), path, schema,
                   TB.READINGS_PARTITIONS)
    batch = TB.with_partitions(_rows(spark, [("B", day2 + 20, 6.0)]), TB.READINGS_PARTITIONS)
    target = TB.read_table(spark, path, schema, TB.READINGS_PARTITIONS, keep_parts=True)
    pruned = target.filter(TB.touched_partitions(batch, list(TB.READINGS_PARTITIONS)))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "lake_day" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.collection_time for r in pruned.collect()] == [day2 + 10]
