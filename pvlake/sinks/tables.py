"""Keyed Parquet tables on shared storage.

A table is a Parquet folder partitioned by a column derived from the key's time,
so a load touches only the partitions its rows fall in:

* lake readings: ``lake_day`` (UTC day of ``collection_time``)
* lake totals:   ``granularity`` and ``lake_year``
* serving:       ``chunk_start`` (the time chunk, see ``operators.lifecycle``)

An upsert reads only the partitions its rows fall in, as literal partition
filters, merges there and overwrites exactly those partitions.  Spark writes the new
files beside the table first and swaps them in when all tasks are done.  One writer
per table at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvlake.functions.time import utc_date
from pvlake.operators.keyed import upsert


def lake_day(ct: str = "collection_time") -> Column:
    return utc_date(ct)


def lake_year(ct: str = "collection_time") -> Column:
    return F.year(utc_date(ct))


def _serving_chunk(totals: bool) -> Column:
    from pvlake.operators.lifecycle import serving_chunk_start
    return serving_chunk_start(F.col("granularity") if totals else None)


READINGS_PARTITIONS = {"lake_day": lake_day}
TOTALS_PARTITIONS = {"granularity": None, "lake_year": lake_year}
SERVING_READINGS_PARTITIONS = {"chunk_start": lambda: _serving_chunk(False)}
SERVING_TOTALS_PARTITIONS = {"granularity": None, "chunk_start": lambda: _serving_chunk(True)}


def with_partitions(df: DataFrame, parts: dict) -> DataFrame:
    """Add the partition columns that follow from a row's own columns."""
    for name, fn in parts.items():
        if fn is not None:
            df = df.withColumn(name, fn())
    return df


def _part_schema(schema: T.StructType, parts: dict) -> T.StructType:
    fields = list(schema.fields)
    for name, fn in parts.items():
        if fn is None:
            continue
        dtype = T.DateType() if name in ("lake_day", "chunk_start") else T.IntegerType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, parts: dict) -> bool:
    """Create an empty table when missing; leave an existing one alone.

    Returns True when the table was created.
    """
    if path_exists(spark, path):
        return False
    empty = spark.createDataFrame([], _part_schema(schema, parts))
    writer = empty.write.mode("ignore")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType, parts: dict,
               keep_parts: bool = False) -> DataFrame:
    """Read a table with its explicit schema (an empty table cannot be inferred)."""
    df = spark.read.schema(_part_schema(schema, parts)).parquet(path)
    return df if keep_parts else df.select(*schema.names)


def _rebalanced(df: DataFrame, parts: dict) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the write tasks: small
    partition values share a task and yield one file each, a huge one (a busy
    day at full scale) is split over several tasks instead of one.
    """
    return df.hint("rebalance", *parts)


def write_table(df: DataFrame, path: str, schema: T.StructType, parts: dict, mode: str = "overwrite") -> None:
    """Write rows (in ``schema`` order) as a partitioned table."""
    out = _rebalanced(with_partitions(df.select(*schema.names), parts), parts)
    writer = out.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def touched_partitions(rows: DataFrame, part_names: list[str]) -> Column:
    """A filter on the partition values ``rows`` fall in, as literal lists.

    The values a batch touches are few (the days or years it spans), so they are
    collected and become partition filters that prune a table's scan to those
    folders.  Keyed rows never carry a null partition value; others may.
    """
    *outer, last = part_names
    found = rows.select(*part_names).distinct().groupBy(*outer).agg(F.sort_array(F.collect_list(last)).alias("values"), F.bool_or(F.isnull(last)).alias("none"))
    cond = F.lit(False)
    for r in found.collect():
        same = [F.col(name).isNull() if r[name] is None else F.col(name) == r[name] for name in outer]
        held = F.coalesce(F.col(last).isin(r["values"]), F.lit(False)) | F.col(last).isNull() if r["none"] else F.col(last).isin(r["values"])
        cond = cond | reduce(Column.__and__, same, held)
    return cond


def upsert_table(spark: SparkSession, path: str, source: DataFrame, schema: T.StructType,
                 parts: dict, key: list[str]) -> None:
    """Last-write-wins merge of ``source`` (one row per key) into the table at ``path``."""
    src = with_partitions(source.select(*schema.names), parts).persist()
    target = read_table(spark, path, schema, parts, keep_parts=True)
    part_names = list(parts)
    try:
        merged = upsert(target.filter(touched_partitions(src, part_names)), src, key)
        (_rebalanced(merged, parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*part_names).parquet(path))
    finally:
        src.unpersist()


def upsert_snapshot(before: DataFrame, source: DataFrame, path: str, schema: T.StructType, parts: dict, key: list[str]) -> DataFrame:
    """Last-write-wins merge of ``source`` into the read-only table ``before``; returns the table after it.

    Only the partitions that ``source`` falls in are written, under ``path``; the
    rows of all others are those of ``before``.
    """
    source, before = (with_partitions(rows.select(*schema.names), parts) for rows in (source, before))
    touched = F.coalesce(touched_partitions(source, list(parts)), F.lit(False))
    write_table(upsert(before.filter(touched), source, key), path, schema, parts)
    return read_table(before.sparkSession, path, schema, parts).unionByName(before.filter(~touched).select(*schema.names))


def append_table(df: DataFrame, path: str, schema: T.StructType, parts: dict) -> None:
    write_table(df, path, schema, parts, mode="append")
