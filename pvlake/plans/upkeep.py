"""Upkeep of deployed tables: new metrics for the readings lake, and erasing devices from every table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvlake.catalog import DEFAULT_CATALOG, READING_KEY, MetricCatalog, readings_schema
from pvlake.functions.columns import evaluate_once
from pvlake.functions.time import timestamp_utc_date
from pvlake.operators import snapshots as S
from pvlake.operators.erasure import mentions, without_devices
from pvlake.operators.keyed import latest_per_key
from pvlake.plans.common import catalog, run_dir, table
from pvlake.sinks import live_tables as LT
from pvlake.sinks import tables as TB

#: Vendor keys of battery temperatures and the columns that hold them.
BATTERY_METRICS = {"BatteryTemperature1": "battery_temperature1", "BatteryTemperature2": "battery_temperature2"}


def _arrival_day(column: str) -> dict:
    return {"landed_day": lambda: timestamp_utc_date(column)}


#: Every table that holds data of devices, with the partition columns it is deployed with.
DEVICE_TABLES = {
    "fleet": {}, "panel_arrays": {}, "backfill_cursors": {},
    "poll_responses": _arrival_day("fetched_at"), "history_responses": _arrival_day("fetched_at"),
    "topic_records": _arrival_day("published_at"), "keyed_messages": _arrival_day("published_at"), "dead_letters": _arrival_day("rejected_at"),
    "lake_readings": TB.READINGS_PARTITIONS, "lake_totals": TB.TOTALS_PARTITIONS,
    "served_readings": TB.SERVING_READINGS_PARTITIONS, "served_totals": TB.SERVING_TOTALS_PARTITIONS,
}
#: Columns with response bodies, which tell of several devices at once.
SHARED_BODIES = {"poll_responses": "body", "dead_letters": "payload"}


def add_metrics(responses: DataFrame, name: str, new_metrics: dict[str, str], cat: MetricCatalog = DEFAULT_CATALOG) -> DataFrame:
    """Add metrics to the deployed readings lake ``name`` and fill them from landed responses.

    The responses are judged anew with the metrics in the catalog.  Of several
    readings of one device and time the latest counts; if the lake has that reading,
    only its new columns are set, otherwise it is inserted whole.  Readings without a
    new metric load nothing, and days without a reading to load are not written.
    Returns each loaded value: ``device_sn, collection_time, column_name, value``.
    """
    spark, new = responses.sparkSession, list(new_metrics.values())
    missing = [c for c in new if c not in spark.table(name).columns]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{c}` DOUBLE' for c in missing)})")

    cat = cat.with_optional(new_metrics)
    readings = S.accepted_readings(S.classify_snapshots(responses.select("seq", "body"), cat), cat, no_default=new)
    latest = latest_per_key(readings, READING_KEY, [F.col("seq").desc(), F.col("device_pos").desc()])
    latest = latest.filter(F.coalesce(*new).isNotNull()).withColumns({"granularity": F.lit(None).cast("int"), "source": F.lit("realtime")})
    path = f"{run_dir(spark, 'add_metrics')}/readings"
    TB.with_partitions(latest.drop("seq", "device_pos"), TB.READINGS_PARTITIONS).write.parquet(path)
    latest = spark.read.parquet(path)

    if not latest.isEmpty():
        before = spark.table(name).filter(TB.touched_partitions(latest, list(TB.READINGS_PARTITIONS)))
        values = latest.select(*READING_KEY, F.struct(*new).alias("new"))
        filled = before.join(values, READING_KEY, "left").withColumns({c: F.coalesce(f"new.{c}", c) for c in new}).select(*before.columns)
        inserted = latest.join(before.select(*READING_KEY), READING_KEY, "left_anti")
        rows = filled.unionByName(inserted, allowMissingColumns=True)
        LT.replace_partitions(rows.hint("rebalance", *TB.READINGS_PARTITIONS), name)
    return latest.unpivot(READING_KEY, new, "column_name", "value").filter("value is not null")


def add_catalog_metrics(spark: SparkSession, tables_dir: str, new_metrics: dict[str, str] | None = None) -> DataFrame:
    """Add newly catalogued metrics to the deployed readings lake and fill them from the landed responses."""
    name = f"{LT.new_database(spark, 'add_catalog_metrics')}.lake_readings"
    lake = table(spark, tables_dir, "lake_readings").select(*readings_schema().names)
    LT.create(TB.with_partitions(lake, TB.READINGS_PARTITIONS), name, list(TB.READINGS_PARTITIONS))
    responses = table(spark, tables_dir, "poll_responses")
    return add_metrics(responses, name, new_metrics or BATTERY_METRICS, catalog(spark, tables_dir))


def erase_from(spark: SparkSession, name: str, serials: Sequence[str], shared: str | None = None) -> tuple[int, int, int]:
    """Erase devices from a deployed table; returns the rows deleted, edited and left.

    A row goes if any of its texts contains a serial.  Where only the response body
    in the column ``shared`` does, and other devices have entries in it, the body is
    edited instead.  Only partitions with such a row are written.  A table without
    partitions is first written anew under the run folder, since Spark empties it
    before it writes: should that write fail, the remaining rows are there.
    """
    rows = spark.table(name)
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    alone = F.exists(F.array(*[mentions(F.col(c), serials) for c in texts if c != shared]), lambda found: found)
    in_body = mentions(F.col(shared), serials) if shared else F.lit(False)
    edited = F.when(~alone & in_body, without_devices(F.col(shared), serials)) if shared else F.lit(None).cast("string")
    judged = evaluate_once(evaluate_once(rows, _edited=edited, _found=alone | in_body), _gone=F.col("_found") & F.col("_edited").isNull())

    counts = judged.groupBy(*parts).agg(F.count("*").alias("n"), F.count_if("_gone").alias("gone"), F.count("_edited").alias("edited")).persist()
    try:
        n, gone, n_edited = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "gone", "edited")]).first()
        left = judged.filter("not _gone")
        if shared:
            left = left.withColumn(shared, F.coalesce("_edited", shared))
        left = left.select(*rows.columns)
        if parts and gone + n_edited:
            LT.drop_partitions(spark, name, counts.filter("gone = n").select(*parts))
            touched = TB.touched_partitions(counts.filter("gone + edited > 0 and gone < n"), parts)
            LT.replace_partitions(left.filter(touched).hint("rebalance", *parts), name)
        elif gone + n_edited:
            path = f"{run_dir(spark, 'erase_devices')}/left"
            left.write.parquet(path)
            spark.read.schema(rows.schema).parquet(path).write.insertInto(name, overwrite=True)
    finally:
        counts.unpersist()
    return gone, n_edited, n - gone


def erase_devices(spark: SparkSession, tables_dir: str, serials: Sequence[str] = ("1770000042",)) -> DataFrame:
    """Erase all data of some devices from every deployed table, leaving that of other devices alone."""
    database, counts = LT.new_database(spark, "erase_devices"), []
    for table_name, parts in DEVICE_TABLES.items():
        name = f"{database}.{table_name}"
        LT.create(TB.with_partitions(table(spark, tables_dir, table_name), parts), name, list(parts))
        counts.append((table_name, *erase_from(spark, name, serials, SHARED_BODIES.get(table_name))))
    return spark.createDataFrame(counts, "table_name string, rows_deleted long, rows_edited long, rows_left long")
