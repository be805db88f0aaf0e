"""Fleet health: freshness of each registered device, and serials that are unregistered
or silent."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.catalog import READING_KEY
from pvlake.operators.keyed import keyed

DEFAULT_FRESHNESS_AS_OF = datetime(2026, 8, 1, tzinfo=timezone.utc)
STALE_AFTER = 86400


def device_freshness(fleet: DataFrame, lake: DataFrame, served: DataFrame,
                     as_of: datetime = DEFAULT_FRESHNESS_AS_OF, stale_after: int = STALE_AFTER) -> DataFrame:
    """Last lake and serving report of each registered device, and its status."""
    as_of_epoch = int(as_of.timestamp())
    as_of_day = as_of.astimezone(timezone.utc).date()
    last_lake = keyed(lake, READING_KEY).groupBy("device_sn").agg(F.max("collection_time").alias("last_lake_time"))
    last_served = keyed(served, READING_KEY).groupBy("device_sn").agg(
        F.max("collection_time").alias("last_served_time"))
    rows = fleet.select("device_sn", "retired_on").join(last_lake, "device_sn", "left").join(
        last_served, "device_sn", "left")
    lag = (F.lit(as_of_epoch) - F.col("last_lake_time")).cast("long")
    status = (
        F.when(F.col("retired_on") <= F.lit(as_of_day), F.lit("retired"))
        .when(F.col("last_lake_time").isNull(), F.lit("silent"))
        .when(lag > stale_after, F.lit("stale"))
        .otherwise(F.lit("fresh"))
    )
    return rows.select("device_sn", "last_lake_time", "last_served_time", lag.alias("lag_seconds"),
                       status.alias("status"))


def orphan_and_silent_devices(fleet: DataFrame, reporting: DataFrame) -> DataFrame:
    """Serials that report but are unregistered, and registered serials that never report.

    ``reporting`` holds one column ``device_sn`` of reporting serials (repeats allowed).
    """
    rep = reporting.filter(F.col("device_sn").isNotNull()).distinct().withColumn("_reports", F.lit(True))
    reg = fleet.select("device_sn").distinct().withColumn("_registered", F.lit(True))
    both = rep.join(reg, "device_sn", "full_outer")
    status = (
        F.when(F.col("_registered").isNull(), F.lit("unregistered"))
        .when(F.col("_reports").isNull(), F.lit("silent"))
    )
    return both.select("device_sn", status.alias("status")).filter(F.col("status").isNotNull())
