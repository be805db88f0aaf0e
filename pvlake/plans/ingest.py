"""Realtime ingestion jobs: landed poll responses to readings, dead letters and reports.

One parse per body feeds every output: the classified frame is persisted once
(memory, then disk) for the several writes of ``ingest_snapshots``, the way the
same batch feeds two sinks elsewhere in the pipeline.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.catalog import READING_KEY, REALTIME_TOPIC, readings_schema
from pvlake.operators import snapshots as S
from pvlake.operators.keyed import latest_per_key
from pvlake.operators.inspect import newest_rows, READING_VIEW
from pvlake.plans.common import catalog, run_dir, table
from pvlake.sinks import tables as TB
from pvlake.sinks.topics import publish, to_messages


def _classified(spark: SparkSession, tables_dir: str):
    cat = catalog(spark, tables_dir)
    responses = table(spark, tables_dir, "poll_responses").select("seq", "fetched_at", "body")
    return S.classify_snapshots(responses, cat), cat


def ingest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses to accepted wide readings, with every side output written.

    Writes under the run folder: ``readings`` (the result), ``dead_letters``,
    ``unmapped_keys``, the ``raw_data`` topic and ``outcomes`` (counts of accepted,
    skipped and rejected bodies).
    """
    out = run_dir(spark, "ingest_snapshots")
    classified, cat = _classified(spark, tables_dir)
    # Only dead letters need the payload: keep the body text just for rejected
    # bodies and bodies with a rejected device, so the persisted frame stays slim.
    needs_payload = (F.col("outcome") == S.REJECTED) | (
        (F.col("outcome") == S.ACCEPTED) & F.exists("devices", lambda d: F.size(d["reasons"]) > 0))
    classified = classified.withColumn("body", F.when(needs_payload, F.col("body")))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        readings = S.accepted_readings(classified, cat)
        readings.write.mode("overwrite").parquet(f"{out}/readings")
        S.snapshot_dead_letters(classified).write.mode("append").parquet(f"{out}/dead_letters")
        S.unmapped_points(classified, cat).write.mode("overwrite").parquet(f"{out}/unmapped_keys")
        S.snapshot_outcomes(classified).groupBy("outcome").count().write.mode("overwrite").parquet(f"{out}/outcomes")
    finally:
        classified.unpersist()
    written = spark.read.parquet(f"{out}/readings")
    cols = ["device_sn", "device_type", "device_state", "collection_time", *cat.columns]
    publish(to_messages(written, REALTIME_TOPIC, cols), f"{out}/topics")
    return written


def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every landed response and its device counts."""
    classified, _ = _classified(spark, tables_dir)
    return S.snapshot_outcomes(classified)


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices rejected inside otherwise valid responses."""
    classified, _ = _classified(spark, tables_dir)
    return S.reading_rejects(classified)


def unmapped_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points whose key is not a realtime catalog key, which ingestion drops."""
    classified, cat = _classified(spark, tables_dir)
    return S.unmapped_points(classified, cat)


def snapshot_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the dead letters of realtime ingestion to a dead-letter table and return them."""
    out = run_dir(spark, "snapshot_dead_letters")
    classified, _ = _classified(spark, tables_dir)
    S.snapshot_dead_letters(classified).write.mode("append").parquet(f"{out}/dead_letters")
    return spark.read.parquet(f"{out}/dead_letters")


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and devices per UTC day by outcome."""
    classified, _ = _classified(spark, tables_dir)
    return S.dead_letter_summary(classified)


def realtime_lake_rows(readings: DataFrame) -> DataFrame:
    """Accepted readings as realtime lake rows, one per key: the latest ``seq`` wins.

    Ties in ``seq`` (devices of one body) go to the lowest ``device_pos``.
    """
    latest = latest_per_key(readings, READING_KEY, [F.col("seq").desc(), F.col("device_pos").asc()])
    metrics = [c for c in readings.columns if c not in ("seq", "device_pos", "device_sn", "device_type",
                                                        "device_state", "collection_time")]
    return latest.select(
        "device_sn", "device_type", "device_state", "collection_time",
        F.lit(None).cast("int").alias("granularity"),
        F.lit("realtime").alias("source"),
        *metrics,
    )


def load_readings_lake(spark: SparkSession, readings: DataFrame, lake_path: str) -> DataFrame:
    """Load accepted readings into a new, empty lake, latest ``seq`` per key winning."""
    schema = readings_schema()
    TB.write_table(realtime_lake_rows(readings), lake_path, schema, TB.READINGS_PARTITIONS)
    return TB.read_table(spark, lake_path, schema, TB.READINGS_PARTITIONS)


def newest_readings_from_payloads(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Raw responses into an empty lake, then the ``n`` newest readings."""
    out = run_dir(spark, "newest_readings_from_payloads")
    classified, cat = _classified(spark, tables_dir)
    lake = load_readings_lake(spark, S.accepted_readings(classified, cat), f"{out}/lake_readings")
    return newest_rows(lake, n, READING_VIEW)


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge stored dead letters under the current catalog and load the readings that now pass.

    Of several letters with one reading the latest wins.  Writes under the run
    folder: ``readings`` (the result), ``lake_readings``, the lake's days that they fall in, and
    ``dead_letters`` without those loaded, for the next run.
    """
    out = run_dir(spark, "dead_letter_replay")
    cat, schema = catalog(spark, tables_dir), readings_schema()
    judged = S.judge_dead_letters(table(spark, tables_dir, "dead_letters"), cat).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        passing = S.accepted_readings(judged, cat).withColumns({"granularity": F.lit(None).cast("int"), "source": F.lit("realtime")})
        latest = latest_per_key(passing, READING_KEY, [F.col("seq").desc(), F.col("device_pos").desc()])
        latest.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{out}/readings")
        S.unsettled_letters(judged).write.parquet(f"{out}/dead_letters")
    finally:
        judged.unpersist()
    readings = spark.read.parquet(f"{out}/readings")
    before = table(spark, tables_dir, "lake_readings").select(*schema.names)
    TB.upsert_snapshot(before, readings, f"{out}/lake_readings", schema, TB.READINGS_PARTITIONS, READING_KEY)
    return readings
