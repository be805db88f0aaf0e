"""Serving table lifecycle: time chunks, retention and compaction.

Serving rows are grouped into time chunks of their ``time`` (UTC):

* readings: 1-day chunks
* totals of granularity 2: 30-day chunks counted from 1970-01-01
* granularity 3: calendar years; granularity 4: decades (years divisible by 10)

A chunk is the unit of retention (whole chunks expire, never single rows) and of
compaction.  Serving tables are stored partitioned by ``chunk_start``, so both are
partition operations and never rewrite a chunk that stays as it is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.functions.time import SECONDS_PER_DAY, date_to_epoch, epoch_day

DEFAULT_AS_OF = datetime(2026, 7, 16, tzinfo=timezone.utc)

# Retention and compression ages: ("days", n) or ("years", n) calendar years.
KEEP_FOR = {None: ("days", 7), 2: ("days", 365), 3: ("years", 5), 4: ("years", 20)}
COMPRESS_AFTER = {None: ("days", 7), 2: ("days", 90), 3: ("years", 1), 4: None}


def _epoch(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp())


def _minus(as_of: datetime, age: tuple[str, int]) -> int:
    """Epoch of ``as_of`` minus an age, calendar years kept calendar-exact."""
    unit, n = age
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    if unit == "days":
        return _epoch(as_of) - n * SECONDS_PER_DAY
    try:
        return _epoch(as_of.replace(year=as_of.year - n))
    except ValueError:  # 29 February in a year without it
        return _epoch(as_of.replace(year=as_of.year - n, day=28))


def _year_start(y: Column) -> Column:
    return date_to_epoch(F.make_date(y, F.lit(1), F.lit(1)))


def chunk_bounds(granularity: Column | None, epoch: Column) -> tuple[Column, Column]:
    """``(chunk_start, chunk_end)`` epochs of the chunk holding ``epoch``.

    ``granularity`` None means the readings table; for totals an unknown
    granularity gives nulls.
    """
    day = epoch_day(epoch)
    if granularity is None:
        start = day.cast("long") * SECONDS_PER_DAY
        return start, start + SECONDS_PER_DAY
    d30 = F.floor(day / 30).cast("long") * 30
    year = F.year(F.date_from_unix_date(day))
    decade = year - F.pmod(year, F.lit(10))
    start = (
        F.when(granularity == 2, d30 * SECONDS_PER_DAY)
        .when(granularity == 3, _year_start(year))
        .when(granularity == 4, _year_start(decade))
    )
    end = (
        F.when(granularity == 2, (d30 + 30) * SECONDS_PER_DAY)
        .when(granularity == 3, _year_start(year + 1))
        .when(granularity == 4, _year_start(decade + 10))
    )
    return start, end


def assign_chunks(serving: DataFrame, table_name: str, totals: bool) -> DataFrame:
    """Add ``table_name``, chunk ``granularity`` and ``chunk_start``/``chunk_end`` epochs."""
    epoch = F.unix_seconds(F.col("time"))
    g = F.col("granularity") if totals else None
    start, end = chunk_bounds(g, epoch)
    out = serving.select(
        "*",
        F.lit(table_name).alias("table_name"),
        (F.col("granularity") if totals else F.lit(None).cast("int")).alias("chunk_granularity"),
        start.alias("_chunk_start"),
        end.alias("_chunk_end"),
    )
    if totals:
        out = out.filter(F.col("granularity").isin(2, 3, 4))
    return out


def chunk_counts(chunked: DataFrame) -> DataFrame:
    """One row per non-empty chunk with its row count.

    A partial count per map task, then one row per chunk crosses the shuffle.
    """
    return chunked.groupBy("table_name", "chunk_granularity", "_chunk_start", "_chunk_end").agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(
        "table_name",
        F.col("chunk_granularity").alias("granularity"),
        F.timestamp_seconds("_chunk_start").alias("chunk_start"),
        F.timestamp_seconds("_chunk_end").alias("chunk_end"),
        "row_count",
    )


def _cutoff(granularity: Column, ages: dict, as_of: datetime) -> Column:
    out = None
    for g, age in ages.items():
        if age is None:
            continue
        cond = granularity.isNull() if g is None else (granularity == g)
        lit = F.lit(_minus(as_of, age))
        out = F.when(cond, lit) if out is None else out.when(cond, lit)
    return out


def expired(granularity: Column, chunk_end_epoch: Column, as_of: datetime = DEFAULT_AS_OF) -> Column:
    """Whether a chunk (by its end) is past its table's keep-for age at ``as_of``."""
    return F.coalesce(chunk_end_epoch <= _cutoff(granularity, KEEP_FOR, as_of), F.lit(False))


def retention_actions(chunks: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mark each chunk ``drop`` when its end is at or before ``as_of`` minus its keep-for age."""
    end = F.unix_seconds("chunk_end")
    expired = end <= _cutoff(F.col("granularity"), KEEP_FOR, as_of)
    return chunks.withColumn("action", F.when(expired, F.lit("drop")).otherwise(F.lit("keep")))


def cold_chunks(chunks: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Kept chunks old enough to compress (granularity 4 never is)."""
    end = F.unix_seconds("chunk_end")
    kept = retention_actions(chunks, as_of).filter(F.col("action") == "keep").drop("action")
    cutoff = _cutoff(F.col("granularity"), COMPRESS_AFTER, as_of)
    return kept.filter(cutoff.isNotNull() & (end <= cutoff))


def readings_day_cutoff(as_of: datetime = DEFAULT_AS_OF) -> int:
    """Epoch before which a readings day chunk (by its end) has expired."""
    return _minus(as_of, KEEP_FOR[None])


def serving_chunk_start(granularity: Column | None) -> Column:
    """Partition value of a serving row: its chunk's first day."""
    start, _ = chunk_bounds(granularity, F.unix_seconds(F.col("time")))
    return F.date_from_unix_date((start / SECONDS_PER_DAY).cast("int"))


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Serving readings per device and UTC hour: rows, mean and peak power, and the last counter seen."""
    power, counter = F.col("total_active_ac_output_power"), F.col("total_active_production")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600)
    return readings.groupBy("device_sn", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(power).alias("avg_power_w"),
        F.max(power).alias("max_power_w"),
        F.max_by(counter, F.when(counter.isNotNull(), F.struct("time", "collection_time"))).alias("production_counter_kwh"))
