"""Decoding flat topic messages into lake rows.

Messages are flat JSON objects.  Fields are taken by name and unknown ones are
ignored; a field whose JSON type does not fit its column is null, and absent
metrics are null.  Rows that cannot be keyed are set aside with a reason:

* ``malformed_json``  the value is not a JSON object
* ``null_key``        ``device_sn`` is absent, null or not text
* ``bad_granularity`` a period message whose granularity differs from its topic
* ``bad_time``        ``collection_time`` is absent or does not convert

Per topic, ``collection_time`` converts differently: ``raw_data`` carries a JSON
number, ``h1_data`` epoch text, ``h2_data``..``h4_data`` a period label that becomes
the epoch of the period's first UTC instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.catalog import BASE_COLUMNS, DEFAULT_CATALOG, MetricCatalog
from pvlake.functions import contracts as C
from pvlake.functions.columns import evaluate_once
from pvlake.functions.time import period_to_epoch, timestamp_utc_date as utc_day

REALTIME, BACKFILL = "realtime", "backfill"
PERIOD_TOPICS = {"h2_data": 2, "h3_data": 3, "h4_data": 4}
EPOCH_TEXT = r"^[0-9]+$"
NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _text(f: Column) -> Column:
    """A variant field as text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def _whole(f: Column) -> Column:
    """A variant field as a long when it is a JSON integer, else null."""
    return F.when(F.schema_of_variant(f).isin(*C.INTEGER_TYPES), F.try_variant_get(f, "$", "long"))


def _one_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else."""
    return F.coalesce(text.rlike(r"^\s*\{") & C.one_value(text), F.lit(False))


_STRICT = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def message_schema(metrics: list[str]) -> str:
    """Read schema of a flat message.

    Numbers are read typed: Spark's JSON reader leaves a numeric field null when
    the message carries text or a fraction for it.  Text fields and the time are
    read as variants so that their JSON type can be checked (the reader would turn
    a number into text).  ``_corrupt`` flags messages the reader could not map.
    """
    fields = ["device_sn variant", "device_type variant", "device_state int",
              "collection_time variant", "granularity int"]
    fields += [f"`{c}` double" for c in metrics]
    return ", ".join(fields + ["_corrupt string"])


def decode_messages(records: DataFrame, catalog: MetricCatalog = DEFAULT_CATALOG,
                    kind: str = "readings", metrics: list[str] | None = None) -> DataFrame:
    """Decode messages of any topic into lake columns plus ``reason``.

    ``kind`` is ``readings`` (raw_data and h1_data: 45 metrics) or ``totals``
    (h2_data to h4_data: the 4 energy columns); ``metrics`` names the columns to
    decode where not all of them are needed.  Rows keep ``seq``, ``topic`` and
    ``published_at``; ``reason`` is null for rows that load.  Each message is
    parsed once, in one pass of the JSON reader.
    """
    if metrics is None:
        metrics = catalog.columns if kind == "readings" else catalog.period_columns
    keep = [c for c in records.columns if c in ("seq", "topic", "published_at", "msg_partition", "msg_offset")]
    parsed = evaluate_once(
        records.select(*keep, "value"),
        _r=F.from_json("value", message_schema(metrics), _STRICT),
        _object=_one_object(F.col("value")),
    )
    r = F.col("_r")
    topic = F.col("topic")
    period_g = _topic_granularity(topic)
    ct_text = _text(r["collection_time"])
    granularity = r["granularity"]
    collection_time = (
        F.when(topic == "raw_data", _whole(r["collection_time"]))
        .when(topic == "h1_data", F.when(ct_text.rlike(EPOCH_TEXT), ct_text.try_cast("long")))
        .when(period_g.isNotNull() & granularity.isin(*PERIOD_TOPICS.values()),
              period_to_epoch(granularity, ct_text))
    )
    decoded = parsed.select(
        *keep,
        _text(r["device_sn"]).alias("device_sn"),
        _text(r["device_type"]).alias("device_type"),
        F.when(topic == "raw_data", r["device_state"]).cast("int").alias("device_state"),
        collection_time.cast("long").alias("collection_time"),
        F.when(topic != "raw_data", granularity).cast("int").alias("granularity"),
        (F.when(topic == "raw_data", F.lit(REALTIME))
         .when(topic == "h1_data", F.lit(BACKFILL))
         .otherwise(F.lit(None).cast("string"))).alias("source"),
        F.when(period_g.isNotNull(), ct_text).alias("label"),
        "_object",
        *[r[c].alias(c) for c in metrics],
    )
    reason = (
        F.when(~F.col("_object"), F.lit("malformed_json"))
        .when(F.col("device_sn").isNull(), F.lit("null_key"))
        .when(period_g.isNotNull() & ~F.equal_null(F.col("granularity"), period_g), F.lit("bad_granularity"))
        .when(F.col("collection_time").isNull(), F.lit("bad_time"))
    )
    return evaluate_once(decoded, reason=reason).drop("_object")


def _topic_granularity(topic: Column) -> Column:
    return F.coalesce(*[F.when(topic == t, F.lit(g)) for t, g in PERIOD_TOPICS.items()])


def lake_rows(decoded: DataFrame, catalog: MetricCatalog = DEFAULT_CATALOG, kind: str = "readings") -> DataFrame:
    """Rows that load, in lake column order, keeping ``seq`` for last-write-wins."""
    metrics = catalog.columns if kind == "readings" else catalog.period_columns
    return decoded.filter(F.col("reason").isNull()).select("seq", *BASE_COLUMNS, *metrics)


def set_aside(decoded: DataFrame) -> DataFrame:
    """Rows the lake loads set aside, with their reason."""
    return decoded.filter(F.col("reason").isNotNull()).select("seq", "topic", "reason")


def read_topics(records: DataFrame, *topics: str) -> DataFrame:
    """Messages of some topics; the filter reaches the Parquet scan."""
    return records.filter(F.col("topic").isin(*topics))


def lost_ranges(messages: DataFrame, span: int = 1_000_000) -> DataFrame:
    """Runs of offsets that no message has, between a partition's first and last: ``msg_partition, lost, first_day, last_day``.

    The days are those of the messages on either side.  Messages are put in order
    within spans of offsets; a span's first message finds the one before it in a
    table of one row per partition and span, so a partition of any length is spread
    over many tasks.
    """
    one = messages.groupBy("msg_partition", "msg_offset").agg(F.min("published_at").alias("published_at"))
    one = one.withColumn("span", F.floor(F.col("msg_offset") / span))
    here = F.struct("msg_offset", "published_at")
    lasts = one.groupBy("msg_partition", "span").agg(F.max(here).alias("last"))
    lasts = lasts.select("msg_partition", "span", F.lag("last").over(Window.partitionBy("msg_partition").orderBy("span")).alias("earlier"))
    before = F.coalesce(F.lag(here).over(Window.partitionBy("msg_partition", "span").orderBy("msg_offset")), F.col("earlier"))
    days = [utc_day(t) for t in (F.col("before.published_at"), F.col("published_at"))]
    return (one.join(lasts, ["msg_partition", "span"]).withColumn("before", before)
            .filter(F.col("msg_offset") > F.col("before.msg_offset") + 1)
            .select("msg_partition", (F.col("msg_offset") - F.col("before.msg_offset") - 1).alias("lost"),
                    F.least(*days).alias("first_day"), F.greatest(*days).alias("last_day")))


def devices_to_refetch(messages: DataFrame) -> DataFrame:
    """Device-days that may miss readings, with the number of lost ranges and messages of their partition."""
    days = lost_ranges(messages).select("msg_partition", "lost", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    days = days.groupBy("msg_partition", "day").agg(F.count("*").alias("lost_ranges"), F.sum("lost").alias("lost_messages"))
    devices = messages.select("msg_partition", F.col("msg_key").alias("device_sn")).distinct()
    return devices.join(days, "msg_partition").groupBy("device_sn", "day").agg(
        F.sum("lost_ranges").alias("lost_ranges"), F.sum("lost_messages").alias("lost_messages"))
