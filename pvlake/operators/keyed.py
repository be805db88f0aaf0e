"""Keyed loading: de-duplication, last-write-wins upsert, first-write-wins insert,
and the high-water mark of incremental syncs.

All of them are joins and aggregations on the key, so Spark hash-partitions by
the key and each task sees whole keys.  A hot device is no hot spot here: the key
includes ``collection_time``, which spreads one device over every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.functions.time import epoch_to_timestamp


#: Partition columns that hold the UTC day of a reading: those of the lake and of serving.
DAY_PARTITIONS = ("lake_day", "chunk_start")


def latest_per_key(df: DataFrame, key: list[str], order: list[Column] | None = None) -> DataFrame:
    """Keep one row per key: the first by ``order`` (default: highest ``seq``).

    ``row_number() == 1`` plans as a ``WindowGroupLimit`` on both sides of the
    shuffle, so only each key's winner per map task crosses the network.  Keys are
    compared exactly; null parts group together.
    """
    order = order or [F.col("seq").desc()]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Last write wins: source rows replace target rows of their key whole.

    ``source`` must hold one row per key.  Target rows of other keys, including
    rows with a null key part (which never match), stay as they are.
    """
    cols = target.columns
    kept = target.join(source.select(*key), on=key, how="left_anti")
    return kept.unionByName(source.select(*cols))


def insert_if_absent(source: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """First write wins: the source rows whose key the target lacks."""
    return source.join(target.select(*key).filter(_key_not_null(key)), on=key, how="left_anti")


def insert_new_keys(source: DataFrame, target: DataFrame, key: list[str],
                    time_col: str = "collection_time") -> DataFrame:
    """``insert_if_absent`` that reads only the target rows in the source's time range.

    One scalar aggregate gives the source's first and last time; as literals they
    prune the target's partitions and row groups, so a small batch never scans a
    large serving table.
    """
    bounds = source.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if bounds["lo"] is None:
        return source.limit(0)
    in_range = F.col(time_col).between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    return insert_if_absent(source, target.filter(in_range), key)


def _key_not_null(key: list[str]) -> Column:
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def keyed(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key has no null part (serving's NOT NULL constraint)."""
    return df.filter(_key_not_null(key))


def high_water_mark(col: str = "collection_time") -> Column:
    """``coalesce(max(col), 0)`` as an aggregate expression."""
    return F.coalesce(F.max(col), F.lit(0)).cast("long")


def mark_value(serving: DataFrame, col: str = "collection_time") -> int:
    """The high-water mark as a driver-side literal, so the sync filter reaches the scan.

    One scalar aggregate: each task reduces its part, the driver receives one row.
    """
    return int(serving.agg(high_water_mark(col).alias("m")).first()["m"])


def with_time(df: DataFrame) -> DataFrame:
    """Add serving's leading ``time`` column, the instant of ``collection_time``."""
    return df.select(epoch_to_timestamp("collection_time").alias("time"), *df.columns)


def rows_to_sync(lake: DataFrame, serving: DataFrame, key: list[str], mark: int | None = None) -> DataFrame:
    """Lake rows serving lacks, one per key, with ``time`` added.

    With a ``mark`` (incremental sync) only rows strictly newer than it qualify and
    the same predicate prunes the serving side of the anti-join, which then reads
    almost nothing.  Without one (full repair) every keyed lake row qualifies.
    When the lake holds a key twice, either row is taken.
    """
    if mark is not None:
        lake, serving = newer_than(lake, mark), newer_than(serving, mark)
    rows = keyed(lake, key).drop(*DAY_PARTITIONS).dropDuplicates(key)
    return with_time(insert_if_absent(rows, serving.select(*key), key))


def newer_than(rows: DataFrame, mark: int) -> DataFrame:
    """Rows collected after ``mark``; in a table with its day partitions, no earlier day is read."""
    newer = F.col("collection_time") > F.lit(mark)
    for day in set(DAY_PARTITIONS) & set(rows.columns):
        newer &= F.col(day) >= F.date_from_unix_date(F.lit(mark // 86400))
    return rows.filter(newer)


def revisions(rows: DataFrame, key: list[str], values: list[str], seq: str = "seq", at: str = "published_at") -> DataFrame:
    """Every version of each key's ``values`` with the time it was valid.

    In order of ``seq``, a version begins at each row whose values differ from the
    row before (nulls are equal).  Adds ``revision`` (from 1), ``valid_from`` and
    ``valid_to``, null for the version that still holds.
    """
    order = Window.partitionBy(*key).orderBy(seq)
    now = F.struct(*values)
    starts = rows.withColumn("_before", F.lag(now).over(order)).filter(~now.eqNullSafe(F.col("_before")))
    return starts.select(*key, F.row_number().over(order).alias("revision"), seq, *values,
                         F.col(at).alias("valid_from"), F.lead(at).over(order).alias("valid_to"))
