"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvlake.catalog import MetricCatalog
from pvlake.session import configure, new_run_dir


#: Landed tables whose JSON bodies cost far more to parse than to move.
LANDED = ("poll_responses", "history_responses", "topic_records")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir`` (one Parquet file or folder per table).

    A landed table of a few small files is dealt out over the cores as it is read.
    The number of its splits is that of the scan alone, so asking runs no job.
    """
    rows = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    return rows.repartition(cores) if name in LANDED and rows.rdd.getNumPartitions() < cores else rows


def catalog(spark: SparkSession, tables_dir: str) -> MetricCatalog:
    return MetricCatalog.from_table(table(spark, tables_dir, "metric_catalog"))


def run_dir(spark: SparkSession, job: str) -> str:
    configure(spark)
    return new_run_dir(spark, job)
