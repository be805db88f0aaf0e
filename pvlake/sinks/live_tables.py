"""Tables of the session's catalog that are changed in place, a partition at a time.

A table has any format that Spark can write.  Formats with ``MERGE INTO`` are merged
by it; the others have the touched partitions read, changed and overwritten.
Spark writes the new files of a partition beside the old ones and swaps them when
all tasks are done, so a failed write changes nothing there.  One writer per table
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.operators.keyed import upsert
from pvlake.session import new_run_dir
from pvlake.sinks.tables import touched_partitions

#: Table formats that take ``MERGE INTO``.
MERGING = ("delta", "hudi", "iceberg")
MB = 1 << 20


def new_database(spark: SparkSession, job: str) -> str:
    """A new database for one run of ``job``, its tables stored under the shared folder."""
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_dir(spark, job)}'")
    return name


def lookup_options(column: str, distinct: int = 100_000) -> dict[str, str]:
    """Parquet options that give each file a Bloom filter on a column of about ``distinct`` values."""
    return {f"parquet.bloom.filter.enabled#{column}": "true", f"parquet.bloom.filter.expected.ndv#{column}": str(distinct)}


def create(rows: DataFrame, name: str, partition_by: list[str], provider: str = "parquet", options: dict[str, str] | None = None,
           sort_by: list[str] | None = None) -> None:
    """Create the table ``name`` from ``rows``, in a format of choice with that format's options.

    With ``sort_by`` each file is sorted, so that a filter on its first column reads
    few pages.
    """
    dealt = rows.hint("rebalance", *partition_by)
    if sort_by:
        dealt = dealt.sortWithinPartitions(*partition_by, *sort_by)
    writer = dealt.writeTo(name).using(provider)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionedBy(*map(F.col, partition_by))
    writer.create()


def provider_of(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Provider'").first()["data_type"].lower()


def partitions(spark: SparkSession, name: str) -> DataFrame:
    """The partition values of a table, one row each, from the catalog alone: no file is read."""
    shown = spark.sql(f"SHOW PARTITIONS {name}")
    fields = spark.table(name).schema
    values = F.str_to_map("partition", F.lit("/"), F.lit("="))
    names = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return shown.select(*[F.nullif(values[n], F.lit("__HIVE_DEFAULT_PARTITION__")).cast(fields[n].dataType).alias(n) for n in names])


def drop_partitions(spark: SparkSession, name: str, expired: DataFrame) -> int:
    """Drop the partitions that ``expired`` lists, with their files; all others stay as they are on disk."""
    specs = [", ".join(f"{c} = null" if row[c] is None else f"{c} = '{row[c]}'" for c in expired.columns) for row in expired.collect()]
    if specs:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION ({spec})" for spec in specs))
    return len(specs)


@contextmanager
def _by_partition(spark: SparkSession) -> Iterator[None]:
    """Let an overwrite replace only the partitions that its rows fall in."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def replace_partitions(rows: DataFrame, name: str) -> None:
    """Overwrite the partitions that ``rows`` fall in; ``rows`` may come from the table itself."""
    with _by_partition(rows.sparkSession):
        rows.select(*rows.sparkSession.table(name).columns).write.insertInto(name, overwrite=True)


def merge_rows(name: str, rows: DataFrame, key: list[str], partition_by: list[str]) -> None:
    """Last write wins: ``rows`` (one per key, with the partition columns) replace the table's rows of their keys.

    ``rows`` are read more than once, so they should be stored or persisted.
    """
    spark = rows.sparkSession
    if provider_of(spark, name) in MERGING:
        same = reduce(Column.__and__, (F.col(f"{name}.{c}") == F.col(f"source.{c}") for c in [*partition_by, *key]))
        rows.alias("source").mergeInto(name, same).whenMatched().updateAll().whenNotMatched().insertAll().merge()
        return
    before = spark.table(name).filter(touched_partitions(rows, partition_by))
    replace_partitions(upsert(before, rows, key).hint("rebalance", *partition_by), name)


def files(spark: SparkSession, name: str, partition_by: list[str]) -> DataFrame:
    """Each file of a table with its partition, its size in bytes and its rows; no column is read."""
    return (spark.table(name).select(*partition_by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
            .groupBy(*partition_by, "file").agg(F.first("bytes").alias("bytes"), F.count("*").alias("rows")))


def compact_small_files(spark: SparkSession, name: str, partition: str, small_bytes: int = 32 * MB, target_bytes: int = 128 * MB,
                        max_small: int = 4) -> DataFrame:
    """Rewrite partitions with more than ``max_small`` small files into files of about ``target_bytes``.

    The files of a partition are laid end to end and cut into equal parts, so no
    part is small unless it is the only one; each part is written by one task.
    Rows keep their order and all their values.  Other partitions are not written,
    and read only for their files' sizes.  The table must be in Parquet.  Returns a row per rewritten partition: its value,
    ``files_before``, ``files_after`` and ``row_count``, counted afterwards.
    """
    found = files(spark, name, [partition])
    size, n_files = F.sum("bytes"), F.count("*")
    parts = F.greatest(F.lit(1), F.least(F.round(size / target_bytes), n_files - 1)).cast("int")
    chosen = (found.groupBy(partition).agg(n_files.alias("files_before"), parts.alias("parts"), F.sum("rows").alias("all_rows"),
                                           F.count_if(F.col("bytes") < small_bytes).alias("small"))
              .filter(F.col("small") > max_small).drop("small").orderBy(partition).collect())  # a row per partition
    kind = spark.table(name).schema[partition].dataType.simpleString()
    if not chosen:
        return spark.createDataFrame([], f"{partition} {kind}, files_before long, files_after long, row_count long")
    first = [0, *accumulate(row["parts"] for row in chosen)]
    plan = spark.createDataFrame([(*row, k) for row, k in zip(chosen, first)], f"{partition} {kind}, files_before long, parts int, all_rows long, first int")
    within = F.coalesce(F.col(partition).isin([row[0] for row in chosen if row[0] is not None]), F.lit(any(row[0] is None for row in chosen)))

    in_order = Window.partitionBy(partition).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.filter(within).withColumn("start", F.coalesce(F.sum("rows").over(in_order), F.lit(0))).alias("f")
    starts = starts.join(plan.alias("p"), F.equal_null(F.col(f"f.{partition}"), F.col(f"p.{partition}"))).select("file", "start", "parts", "all_rows", "first")
    rows = spark.table(name).filter(within).select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    part = F.col("first") + F.floor((F.col("start") + F.col("place")) * F.col("parts") / F.col("all_rows"))
    cut = rows.join(starts, "file").repartitionById(first[-1], part.cast("int"))
    replace_partitions(cut.sortWithinPartitions(partition, "file", "place"), name)

    after = files(spark, name, [partition]).filter(within).groupBy(partition).agg(F.count("*").alias("files_after"), F.sum("rows").alias("row_count"))
    return (plan.alias("p").join(after.alias("a"), F.equal_null(F.col(f"p.{partition}"), F.col(f"a.{partition}")))
            .select(f"p.{partition}", "files_before", "files_after", "row_count"))
