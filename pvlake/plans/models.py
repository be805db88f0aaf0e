"""Model jobs: daily production forecasts, power anomalies, profile clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvlake.operators import models as M
from pvlake.plans.common import table


def forecast_daily_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered device's daily production for July 2026, from daily totals before it."""
    return M.forecast_daily_production(table(spark, tables_dir, "lake_totals"), table(spark, tables_dir, "fleet"))


def power_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far below what the device's site peers produce in that month and local hour."""
    return M.power_anomalies(table(spark, tables_dir, "lake_readings"), table(spark, tables_dir, "fleet"))


def device_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Devices grouped into ``k`` clusters by their normalised hourly power profile."""
    return M.profile_clusters(table(spark, tables_dir, "lake_readings"), table(spark, tables_dir, "fleet"), k)
