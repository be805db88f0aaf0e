"""Loading every topic into the deployed lakes with an account of what became of each message."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.catalog import DEFAULT_CATALOG, READING_KEY, TOTALS_KEY, MetricCatalog, readings_schema, totals_schema
from pvlake.functions.time import timestamp_utc_date
from pvlake.operators import topics as TP
from pvlake.operators.keyed import latest_per_key
from pvlake.plans.common import catalog, run_dir, table
from pvlake.plans.lake import READING_TOPICS, TOTALS_TOPICS
from pvlake.sinks import live_tables as LT
from pvlake.sinks import tables as TB

OUTCOMES = ("set_aside", "superseded", "inserted", "replaced", "unchanged")


def deploy_lake(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Create both lake tables in a database of their own, partitioned as loads touch them; returns the database."""
    database = LT.new_database(spark, job)
    for name, schema, parts in (("lake_readings", readings_schema(), TB.READINGS_PARTITIONS), ("lake_totals", totals_schema(), TB.TOTALS_PARTITIONS)):
        LT.create(TB.with_partitions(table(spark, tables_dir, name).select(*schema.names), parts), f"{database}.{name}", list(parts))
    return database


def load_with_account(records: DataFrame, name: str, kind: str, folder: str, cat: MetricCatalog = DEFAULT_CATALOG) -> DataFrame:
    """Upsert topic messages into the deployed lake table ``name`` and count what became of each.

    ``kind`` is ``readings`` or ``totals``.  Of the messages of one key the highest
    ``seq`` is compared with the table's rows of that key.  Only partitions with a
    new or different row are written, so loading the same messages again writes
    nothing.  Messages that cannot load are kept under ``folder``.  Returns per
    ``topic`` and ``day`` of publishing the number of ``messages`` and of each outcome.
    """
    spark = records.sparkSession
    schema, parts, key = ((readings_schema(), TB.READINGS_PARTITIONS, READING_KEY) if kind == "readings"
                          else (totals_schema(), TB.TOTALS_PARTITIONS, TOTALS_KEY))
    day = timestamp_utc_date("published_at").alias("day")
    decoded = TP.decode_messages(records, cat, kind).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        TP.set_aside(decoded).write.mode("append").parquet(f"{folder}/set_aside_{kind}")
        decoded.groupBy("topic", day).agg(F.count("*").alias("messages"), F.count("reason").alias("set_aside")).write.parquet(f"{folder}/messages_{kind}")
        latest = latest_per_key(decoded.filter("reason is null"), key).select("topic", day, *schema.names)
        TB.with_partitions(latest, parts).write.parquet(f"{folder}/latest_{kind}")
    finally:
        decoded.unpersist()

    latest = spark.read.parquet(f"{folder}/latest_{kind}")
    new = latest.select(*key, F.struct(*schema.names).alias("new"))
    stored = spark.table(name).filter(F.coalesce(TB.touched_partitions(latest, list(parts)), F.lit(False)))
    held = (stored.select(*key, F.struct(*schema.names).alias("old")).join(new, key).groupBy(*key)
            .agg(F.bool_and(F.equal_null("old", "new")).alias("same"), F.count("*").alias("copies")))
    outcome = F.when(F.col("same").isNull(), "inserted").when(F.col("same"), "unchanged").otherwise("replaced")
    # The next step overwrites what these outcomes were judged by, so they are written first.
    latest.join(held, key, "left").withColumn("outcome", outcome).write.parquet(f"{folder}/outcomes_{kind}")
    judged = spark.read.parquet(f"{folder}/outcomes_{kind}")
    changes = judged.filter("outcome <> 'unchanged' or copies > 1").select(*spark.table(name).columns)
    if not changes.isEmpty():
        LT.merge_rows(name, changes, key, list(parts))

    won = judged.groupBy("topic", "day").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES[2:]])
    counted = spark.read.parquet(f"{folder}/messages_{kind}").join(won, ["topic", "day"], "left").na.fill(0, OUTCOMES[2:])
    superseded = F.col("messages") - F.col("set_aside") - F.col("inserted") - F.col("replaced") - F.col("unchanged")
    return counted.withColumn("superseded", superseded).select("topic", "day", "messages", *OUTCOMES)


def load_topics(records: DataFrame, database: str, cat: MetricCatalog = DEFAULT_CATALOG) -> DataFrame:
    """Load the reading and period topics into both lake tables of ``database``, with the account of all messages."""
    folder = run_dir(records.sparkSession, "lake_load_audit")
    readings = load_with_account(TP.read_topics(records, *READING_TOPICS), f"{database}.lake_readings", "readings", folder, cat)
    totals = load_with_account(TP.read_topics(records, *TOTALS_TOPICS), f"{database}.lake_totals", "totals", folder, cat)
    return readings.unionByName(totals)


def lake_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all topics into the deployed lakes and account for every message per topic and day."""
    database = deploy_lake(spark, tables_dir, "lake_load_audit")
    return load_topics(table(spark, tables_dir, "topic_records"), database, catalog(spark, tables_dir))
