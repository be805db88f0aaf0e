"""Session helpers: configuration that the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for, applied only where the caller left them unset.
# Time arithmetic never depends on the session time zone, which is left alone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM never compiles a method above this size.  A plan with a column per metric
    # makes such methods; past the limit Spark runs it through smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``RECOMMENDED_CONF`` that the caller has not set."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lake, serving, dead-letter and checkpoint locations of the jobs live under
    it, so every executor sees them and a lost executor loses nothing.  When the
    session names none, the jobs use the session's warehouse directory, where
    Spark keeps managed tables.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pvlake/{job}-{uuid.uuid4().hex[:12]}"
