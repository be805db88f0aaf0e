"""Lake jobs: load topics into the keyed lake tables, and report on the topics.

Loads decode each message once, keep the highest ``seq`` per key (a shuffle on
the key, with a partial top-1 per map task), and merge into the lake by
partition: only the days (readings) or years (totals) a load touches are read
and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.catalog import READING_KEY, TOTALS_KEY, readings_schema, serving_schema, totals_schema
from pvlake.functions.time import period_to_epoch
from pvlake.operators import topics as TP
from pvlake.operators.keyed import insert_new_keys, keyed, latest_per_key, mark_value, revisions, rows_to_sync, with_time
from pvlake.plans.common import catalog, run_dir, table
from pvlake.sinks import live_tables as LT
from pvlake.sinks import tables as TB

READING_TOPICS = ("raw_data", "h1_data")
TOTALS_TOPICS = tuple(TP.PERIOD_TOPICS)
SERVING_READINGS_PARTS = TB.SERVING_READINGS_PARTITIONS
SERVING_TOTALS_PARTS = TB.SERVING_TOTALS_PARTITIONS


def decoded_topics(spark: SparkSession, tables_dir: str, topics: tuple[str, ...], kind: str, metrics: list[str] | None = None) -> DataFrame:
    """The messages of some topics, decoded with all metrics of their ``kind`` or only those named."""
    cat = catalog(spark, tables_dir)
    records = TP.read_topics(table(spark, tables_dir, "topic_records"), *topics)
    return TP.decode_messages(records, cat, kind, metrics)


def latest_rows(decoded: DataFrame, key: list[str], kind: str) -> DataFrame:
    """One loadable row per key, the highest ``seq`` winning, without ``seq``."""
    rows = TP.lake_rows(decoded, kind=kind)
    return latest_per_key(rows, key).drop("seq")


def bootstrap_table(spark: SparkSession, path: str, rows: DataFrame, schema, parts: dict) -> None:
    """Create the table at ``path`` holding ``rows`` (the table as it was before a run)."""
    TB.ensure_table(spark, path, schema, parts)
    TB.write_table(rows, path, schema, parts, mode="overwrite")


def append_serving(rows: DataFrame, path: str, lake_schema, parts: dict) -> None:
    """Append rows (with ``time``) to a serving table, partitioned by time chunk."""
    TB.write_table(rows, path, serving_schema(lake_schema), parts, mode="append")


def load_readings(spark: SparkSession, lake_path: str, rows: DataFrame) -> bool:
    """Upsert rows into the readings lake; False (and no write) when there are none."""
    if rows.isEmpty():
        return False
    TB.upsert_table(spark, lake_path, rows, readings_schema(), TB.READINGS_PARTITIONS, READING_KEY)
    return True


def backfill_intraday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday history messages into the readings lake, then the serving sync.

    The lake after the run is the lake before it with every loaded key replaced
    whole.  The table is only read: the days that the messages touch are written
    under the run folder, all others are returned as they are (``services.load_readings``
    does the same in place).  Undecodable or keyless messages
    go to ``set_aside``; nothing is written when no message qualifies.  Returns
    the lake after the run.
    """
    out = run_dir(spark, "backfill_intraday")
    decoded = decoded_topics(spark, tables_dir, ("h1_data",), "readings")
    TP.set_aside(decoded).write.mode("overwrite").parquet(f"{out}/set_aside")
    schema = readings_schema()
    before = table(spark, tables_dir, "lake_readings").select(*schema.names)
    rows = latest_rows(decoded, READING_KEY, "readings").persist()
    try:
        if rows.isEmpty():
            return before
        lake = TB.upsert_snapshot(before, rows, f"{out}/lake_readings", schema, TB.READINGS_PARTITIONS, READING_KEY)
    finally:
        rows.unpersist()
    served = table(spark, tables_dir, "served_readings")
    new_rows = rows_to_sync(lake, served, READING_KEY, mark_value(served))
    append_serving(new_rows, f"{out}/served_readings", schema, SERVING_READINGS_PARTS)
    return lake


def backfill_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, monthly and yearly totals into the totals lake; new keys into serving.

    Serving is first write wins: a key it already holds is never replaced.
    Returns the lake after the run; only the years that the messages touch are
    written, under the run folder.
    """
    out = run_dir(spark, "backfill_period_totals")
    decoded = decoded_topics(spark, tables_dir, TOTALS_TOPICS, "totals")
    TP.set_aside(decoded).write.mode("overwrite").parquet(f"{out}/set_aside")
    schema = totals_schema()
    before = table(spark, tables_dir, "lake_totals").select(*schema.names)
    rows = latest_rows(decoded, TOTALS_KEY, "totals").persist()
    try:
        if rows.isEmpty():
            return before
        lake = TB.upsert_snapshot(before, rows, f"{out}/lake_totals", schema, TB.TOTALS_PARTITIONS, TOTALS_KEY)
        served = table(spark, tables_dir, "served_totals")
        fresh = with_time(insert_new_keys(rows, served, TOTALS_KEY))
        append_serving(fresh, f"{out}/served_totals", schema, SERVING_TOTALS_PARTS)
    finally:
        rows.unpersist()
    return lake


def rebuild_readings_from_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the realtime and intraday topics into an empty readings lake."""
    out = run_dir(spark, "rebuild_readings_from_topics")
    decoded = decoded_topics(spark, tables_dir, READING_TOPICS, "readings")
    lake_path = f"{out}/lake_readings"
    schema = readings_schema()
    TB.write_table(latest_rows(decoded, READING_KEY, "readings"), lake_path, schema, TB.READINGS_PARTITIONS)
    return TB.read_table(spark, lake_path, schema, TB.READINGS_PARTITIONS)


def rebuild_totals_from_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the daily, monthly and yearly topics into an empty totals lake."""
    out = run_dir(spark, "rebuild_totals_from_topics")
    decoded = decoded_topics(spark, tables_dir, TOTALS_TOPICS, "totals")
    lake_path = f"{out}/lake_totals"
    schema = totals_schema()
    TB.write_table(latest_rows(decoded, TOTALS_KEY, "totals"), lake_path, schema, TB.TOTALS_PARTITIONS)
    return TB.read_table(spark, lake_path, schema, TB.TOTALS_PARTITIONS)


def topic_decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the lake loads set aside, with the first reason that applies."""
    readings = decoded_topics(spark, tables_dir, READING_TOPICS, "readings", metrics=[])
    totals = decoded_topics(spark, tables_dir, TOTALS_TOPICS, "totals", metrics=[])
    return TP.set_aside(readings).unionByName(TP.set_aside(totals))


def period_label_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (granularity, label) on the period topics with its period's start epoch."""
    decoded = decoded_topics(spark, tables_dir, TOTALS_TOPICS, "totals", metrics=[])
    labels = (
        decoded.filter((F.col("reason").isNull()) | (F.col("reason") != "malformed_json"))
        .filter(F.col("label").isNotNull() & F.col("granularity").isNotNull())
        .select("granularity", "label")
        .distinct()
    )
    epoch = F.when(F.col("granularity").isin(2, 3, 4), period_to_epoch("granularity", "label"))
    return labels.select("granularity", "label", epoch.cast("long").alias("epoch"))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading keys carried by more than one message, and how many distinct versions."""
    decoded = decoded_topics(spark, tables_dir, READING_TOPICS, "readings")
    rows = decoded.filter(F.col("reason").isNull())
    lake_cols = readings_schema().names
    return (
        rows.groupBy(*READING_KEY)
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(F.struct(*lake_cols)).alias("versions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.array_sort(F.collect_set("topic")).alias("topics"),
        )
        .filter(F.col("messages") > 1)
    )


def refetch_lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days whose history must be fetched because the broker deleted messages before they were read."""
    return TP.devices_to_refetch(table(spark, tables_dir, "keyed_messages"))


def late_arrivals(spark: SparkSession, tables_dir: str, threshold: int = 900) -> DataFrame:
    """Realtime messages published more than ``threshold`` seconds after their reading."""
    decoded = decoded_topics(spark, tables_dir, ("raw_data",), "readings", metrics=[])
    delay = F.unix_seconds("published_at") - F.col("collection_time")
    return (
        decoded.filter(F.col("reason").isNull())
        .select("seq", "device_sn", "collection_time", "published_at", delay.alias("delay_seconds"))
        .filter(F.col("delay_seconds") > threshold)
    )


def period_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each period total sent on the period topics, and when it was valid."""
    decoded = decoded_topics(spark, tables_dir, TOTALS_TOPICS, "totals").filter(F.col("reason").isNull())
    return revisions(decoded, TOTALS_KEY, catalog(spark, tables_dir).period_columns)


def migrate_lake_format(spark: SparkSession, tables_dir: str, provider: str = "orc", options: dict[str, str] | None = None) -> DataFrame:
    """Move the readings lake into a new keyed table of the format ``provider`` and return it.

    ``options`` are the format's own.  The new table has one row per key and is
    partitioned by day, ready for ``live_tables.merge_rows``; rows without a key go to
    the table ``quarantine`` beside it.  The old lake is only read.
    """
    database = LT.new_database(spark, "migrate_lake_format")
    columns = readings_schema().names
    lake = table(spark, tables_dir, "lake_readings").select(*columns)
    one_per_key = TB.with_partitions(keyed(lake, READING_KEY).dropDuplicates(READING_KEY), TB.READINGS_PARTITIONS)
    LT.create(one_per_key, f"{database}.lake_readings", list(TB.READINGS_PARTITIONS), provider, options)
    LT.create(lake.filter("device_sn is null or collection_time is null"), f"{database}.quarantine", [], provider, options)
    return spark.table(f"{database}.lake_readings").select(*columns)
