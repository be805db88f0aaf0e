"""Inspection: the newest rows of a lake table.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each task keeps its
own top ``n`` and only those reach the final merge, so the cost is one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.functions.time import readable_time

READING_VIEW = ["total_active_ac_output_power", "daily_active_production", "total_consumption_power"]
TOTALS_VIEW = ["total_active_production", "total_grid_feed_in", "total_consumption", "total_energy_purchased"]


def newest_rows(lake: DataFrame, n: int = 5, metrics: list[str] = READING_VIEW,
                identity: tuple[str, ...] = ("device_sn", "device_type", "source")) -> DataFrame:
    """The ``n`` rows with the greatest ``collection_time``, ties by serial (nulls last)."""
    top = (
        lake.filter(F.col("collection_time").isNotNull())
        .orderBy(F.col("collection_time").desc(), F.col("device_sn").asc_nulls_last())
        .limit(n)
    )
    return top.select(
        *identity,
        readable_time("collection_time").alias("readable_time"),
        "collection_time",
        *metrics,
    )


def newest_period_totals(lake_totals: DataFrame, granularity: int, n: int = 5) -> DataFrame:
    """The ``n`` newest period totals of one granularity, with the energy columns."""
    rows = lake_totals.filter(F.col("granularity") == granularity)
    return newest_rows(rows, n, TOTALS_VIEW, identity=("device_sn", "device_type", "granularity"))
