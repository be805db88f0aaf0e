"""Reading landed API responses and topic messages, in batch or as a stream.

Responses land as files: one body per line of text, JSON lines with the body as
a field, or Parquet tables with ``seq`` and ``body``.  Topic messages come from
Kafka or from the same kinds of files.  Every reader yields the columns the
operators expect: ``seq`` and ``body`` for responses, ``seq``, ``topic`` and
``value`` (plus their metadata) for messages.  ``seq`` orders rows by arrival: a number,
for Kafka a struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _with_seq(df: DataFrame) -> DataFrame:
    """Number rows when the landing format carries no sequence: by the time their file was written, then by line.

    That takes a sort, since files are not read in the order in which they came.
    """
    if "seq" in df.columns:
        return df
    placed = df.select("*", F.col("_metadata.file_modification_time").alias("landed_at"), F.monotonically_increasing_id().alias("line"))
    return placed.orderBy("landed_at", "line").select(*df.columns, F.monotonically_increasing_id().alias("seq"))


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None) -> DataFrame:
    """Landed response bodies as ``(seq, body, ...)``.

    ``fmt`` is ``text`` (one body per line), ``json`` (records with a ``body``
    field) or ``parquet``.
    """
    if fmt == "text":
        return _with_seq(spark.read.text(path).withColumnRenamed("value", "body"))
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return _with_seq(reader.format(fmt).load(path))


def stream_responses(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Landed responses as a stream; text lines get ``body`` only (no ``seq``)."""
    if fmt == "text":
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.text(path).withColumnRenamed("value", "body")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(fmt).load(path)


def read_kafka_topics(spark: SparkSession, servers: str, topics: list[str],
                      options: dict | None = None) -> DataFrame:
    """Whole topics, earliest to latest, as topic records."""
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
           .option("endingOffsets", "latest").options(**(options or {})).load())
    return kafka_records(raw)


def kafka_records(raw: DataFrame) -> DataFrame:
    """Rows of the Kafka source as topic records.

    Offsets of different partitions cannot be compared, so ``seq`` is a struct: the
    time of publishing, then partition and offset.
    """
    seq = F.struct(F.col("timestamp").alias("published_at"), F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"))
    return raw.select(seq.alias("seq"), "topic", F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"), F.col("key").cast("string").alias("msg_key"),
                      F.col("timestamp").alias("published_at"), F.col("value").cast("string").alias("value"))


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Messages published to a topic folder (``publish`` with ``format="files"``).

    ``seq`` is the one they were published with or else the time of publishing, so
    a later message wins whatever files hold the two.
    """
    rows = spark.read.schema("topic string, key string, value string, published_at timestamp, seq long").json(path)
    return rows.select("topic", F.col("key").alias("msg_key"), "value", "published_at",
                       F.coalesce("seq", F.unix_micros("published_at")).alias("seq"))
