"""Deployed tables are changed in place: what a job does not touch stays as it is on disk.  All rows are made up."""

from __future__ import annotations

import glob
import math
import os
import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import functions as F

from pvlake.catalog import READING_KEY, readings_schema
from pvlake.operators.energy import lifetime_production_series
from pvlake.operators.keyed import with_time
from pvlake.plans import lake, serving
from pvlake.sinks import live_tables as LT
from pvlake.sinks import tables as TB

DAY = 86400
JULY = 1782864000  # 2026-07-01, midnight UTC
AS_OF = datetime(2026, 7, 16, tzinfo=timezone.utc)


def _readings(spark, rows):
    base = spark.createDataFrame(rows, "device_sn string, collection_time long, total_active_production double")
    return base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in readings_schema().fields])


def _served(spark, rows, **options):
    name = f"{LT.new_database(spark, 'test')}.served_readings"
    LT.create(TB.with_partitions(with_time(_readings(spark, rows)), TB.SERVING_READINGS_PARTITIONS), name, ["chunk_start"], **options)
    return name


def _files(spark, name):
    """Path and time of change of each file of a table, by partition."""
    folder = spark.sql(f"DESCRIBE EXTENDED {name}").filter("col_name = 'Location'").first()["data_type"].removeprefix("file:")
    found = {}
    for path in glob.glob(f"{folder}/*/*.parquet"):
        found.setdefault(os.path.basename(os.path.dirname(path)).split("=")[1], {})[path] = os.stat(path).st_mtime_ns
    return found


def _rows(frame):
    return Counter(tuple(r) for r in frame.select("device_sn", "collection_time", "total_active_production").collect())


def test_retention_drops_expired_partitions_only(spark):
    rows = [(sn, JULY + d * DAY + 60, 1.0) for d in range(15) for sn in "AB"]
    name = _served(spark, rows)
    before = _files(spark, name)
    assert serving.expire_chunks(spark, name, AS_OF) == 8
    kept = {day: files for day, files in before.items() if day >= "2026-07-09"}
    assert _files(spark, name) == kept and len(kept) == 7
    assert _rows(spark.table(name)) == Counter(r for r in rows if r[1] >= JULY + 8 * DAY)
    assert serving.expire_chunks(spark, name, AS_OF) == 0


def test_cold_chunks_are_rewritten_in_place(spark):
    rows = [(sn, JULY + d * DAY + t, float(t)) for d in (7, 8, 14) for t in range(50) for sn in "BA"]
    name = _served(spark, rows)
    before = _files(spark, name)
    serving.compact_chunks(spark, name, READING_KEY, datetime(2026, 7, 17, tzinfo=timezone.utc))  # the 8th has expired, the 9th is cold
    after = _files(spark, name)
    assert {day for day in before if before[day] != after[day]} <= {"2026-07-09"}
    assert _rows(spark.table(name)) == Counter(rows)


@pytest.mark.parametrize(("small", "target", "one"), [(32 * LT.MB, 128 * LT.MB, True), (60_000, 150_000, False)])
def test_small_files_are_packed(spark, small, target, one):
    rng = random.Random(1)
    name = f"{LT.new_database(spark, 'test')}.lake_readings"
    rows = [("A", JULY + h * 3600 + rng.randrange(3600), rng.random()) for h in range(24) for _ in range(2000)]  # 24 files
    rows += [("A", JULY + DAY + h * 3600, None) for h in range(4)] * 2  # 4 files, repeated rows
    rows += [(None, None, float(k)) for k in range(10)]  # 5 files or more without a day
    frame = TB.with_partitions(_readings(spark, rows), TB.READINGS_PARTITIONS)
    part = F.coalesce(F.floor(F.col("collection_time") / 3600) % 24, F.col("total_active_production")).cast("int")
    frame.repartitionById(24, part).writeTo(name).using("parquet").partitionedBy(F.col("lake_day")).create()
    before = _files(spark, name)
    done = LT.compact_small_files(spark, name, "lake_day", small_bytes=small, target_bytes=target).collect()
    after = _files(spark, name)
    assert {str(r["lake_day"]) if r["lake_day"] else None for r in done} == {"2026-07-01", None}
    for r in done:
        day = str(r["lake_day"]) if r["lake_day"] else "__HIVE_DEFAULT_PARTITION__"
        assert r["files_before"] == len(before[day]) > r["files_after"] == len(after[day]) >= 1
        assert sum(os.path.getsize(f) < small for f in after[day]) <= 1
        assert (r["files_after"] == 1) == (one or r["lake_day"] is None)
    assert {r["row_count"] for r in done} == {48_000, 10}
    assert after["2026-07-02"] == before["2026-07-02"] and _rows(spark.table(name)) == Counter(rows)
    assert LT.compact_small_files(spark, name, "lake_day", small_bytes=small, target_bytes=target).count() == 0


def test_changed_readings_reach_serving_by_day(spark):
    same = [("A", JULY + 10 * DAY + t, 1.0) for t in range(5)]
    served = [*same, ("A", JULY + 11 * DAY, 1.0), ("A", JULY + 11 * DAY + 1, None), ("gone", JULY + 11 * DAY, 1.0), ("A", JULY, 1.0), ("only", JULY + 12 * DAY, 1.0)]
    stored = [*same, ("A", JULY + 11 * DAY, 2.0), ("A", JULY + 11 * DAY + 1, None), ("new", JULY + 11 * DAY, 3.0), ("new", JULY + 13 * DAY, None),
              ("A", JULY, 9.0), (None, JULY + 11 * DAY, 1.0), ("B", None, 1.0)]
    name, readings = _served(spark, served), _readings(spark, stored)
    before = _files(spark, name)
    changes = serving.sync_changes(spark, readings, name, AS_OF)
    assert {(r["action"], r["device_sn"], r["collection_time"], r["total_active_production"]) for r in changes.collect()} == {
        ("replace", "A", JULY + 11 * DAY, 2.0), ("insert", "new", JULY + 11 * DAY, 3.0), ("insert", "new", JULY + 13 * DAY, None)}
    after = _files(spark, name)
    assert {day for day in after if after[day] != before.get(day)} == {"2026-07-12", "2026-07-14"}
    assert _rows(spark.table(name)) == Counter([*[r for r in served if r != ("A", JULY + 11 * DAY, 1.0)], *stored[5:6], *stored[7:9]])
    assert serving.sync_changes(spark, readings, name, AS_OF).count() == 0


def test_rows_merge_into_a_table_of_another_format(spark, monkeypatch):
    name = f"{LT.new_database(spark, 'test')}.lake_readings"
    old, new = [("A", JULY, 1.0), ("B", JULY, 1.0)], [("A", JULY, 2.0), ("A", JULY + DAY, 3.0)]
    LT.create(TB.with_partitions(_readings(spark, old), TB.READINGS_PARTITIONS), name, ["lake_day"], "orc", {"compression": "zstd"})
    source = TB.with_partitions(_readings(spark, new), TB.READINGS_PARTITIONS)
    for _ in range(2):
        LT.merge_rows(name, source, READING_KEY, ["lake_day"])
        assert _rows(spark.table(name)) == Counter([old[1], *new])
    monkeypatch.setattr(LT, "MERGING", ("orc",))  # the statement is complete, so that only the format's lack of it is left
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        LT.merge_rows(name, source, READING_KEY, ["lake_day"])


def test_migrated_lake_has_one_row_per_key(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    old = spark.read.parquet(f"{tables_dir}/lake_readings.parquet").select(*readings_schema().names)
    new = lake.migrate_lake_format(spark, tables_dir)
    assert new.columns == old.columns and new.exceptAll(old).count() == 0
    keys = old.filter("device_sn is not null and collection_time is not null").select(*READING_KEY).distinct()
    assert new.count() == keys.count() == new.select(*READING_KEY).distinct().count()


def test_one_device_is_read_from_few_pages(spark):
    n, rows = 200, spark.range(200_000).select(F.format_string("%010d", F.col("id") % 200).alias("device_sn"), (F.col("id") + JULY).alias("time"))
    name = f"{LT.new_database(spark, 'test')}.readings"
    LT.create(rows.withColumn("g", F.lit(1)), name, ["g"], options=LT.lookup_options("device_sn", n), sort_by=["device_sn", "time"])
    found = serving.device_rows(spark.table(name), "0000000042").drop("g")
    assert len(found.collect()) == 1000
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 50_000
    assert serving.device_rows(spark.table(name), "00000000425").count() == 0


def _series(rows):
    """The series in plain Python, device by device."""
    devices = {}
    for sn, t, kwh in rows:
        if sn is not None and t is not None and kwh is not None and kwh > 0:
            times = devices.setdefault(sn, {})
            times[t] = max(kwh, times.get(t, 0))
    found = set()
    for sn, times in devices.items():
        meter, before, greatest, previous = 1, 0.0, 0.0, 0.0
        for t in sorted(times):
            if times[t] < previous / 2:
                meter, before, greatest = meter + 1, before + greatest, 0.0
            previous, greatest = times[t], max(greatest, times[t])
            found.add((sn, t, times[t], meter, before + greatest))
    return found


def test_lifetime_series_across_meters_and_days(spark):
    rng, rows = random.Random(4), []
    for sn, n in (("busy", 3000), ("B", 40), ("C", 1)):
        kwh = 1000.0
        for k in range(n):
            draw = rng.random()
            kwh = float(rng.randrange(1, 50)) if draw < .01 else kwh - 8 if draw < .05 and kwh > 20 else kwh + rng.randrange(9)
            rows.append((sn, JULY + k * 997 + (k // 500) * 3 * DAY, 0.0 if .05 < draw < .1 else kwh))
    rows += [rows[5], (*rows[7][:2], 1.0), (None, JULY, 5.0), ("B", None, 5.0), ("D", JULY, None), ("E", JULY, 0.0)]
    found = lifetime_production_series(_readings(spark, rows)).collect()
    assert len(found) == len({r[:2] for r in found}) and {tuple(r) for r in found} == _series(rows)
    assert max(r["meter"] for r in found) > 5 and all(math.isfinite(r["lifetime_kwh"]) for r in found)
    assert lifetime_production_series(_readings(spark, [])).count() == 0
