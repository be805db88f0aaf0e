"""Analytical jobs over the lake, serving, registry and topic tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.functions.time import timestamp_utc_date, utc_date
from pvlake.operators import battery
from pvlake.operators import energy as E
from pvlake.operators import fleet as FL
from pvlake.operators import totals as TT
from pvlake.operators.inspect import newest_period_totals, newest_rows
from pvlake.plans.common import table
from pvlake.plans.lake import decoded_topics

# Relative standard deviation of the distinct-count sketch; three deviations stay
# within 5%.
DISTINCT_RSD = 0.015
# Accuracy of percentile sketches: rank error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def _lake(spark, d):
    return table(spark, d, "lake_readings")


def _totals(spark, d):
    return table(spark, d, "lake_totals")


def _fleet(spark, d):
    return table(spark, d, "fleet")


def latest_readings(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` newest lake readings across all devices."""
    return newest_rows(_lake(spark, tables_dir), n)


def latest_period_totals(spark: SparkSession, tables_dir: str, granularity: int = 2, n: int = 5) -> DataFrame:
    """The ``n`` newest period totals of one granularity."""
    return newest_period_totals(_totals(spark, tables_dir), granularity, n)


def device_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.device_daily_energy(_lake(spark, tables_dir), _fleet(spark, tables_dir))


def peak_power_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.peak_power_per_day(_lake(spark, tables_dir))


def hourly_power_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.hourly_power_profile(_lake(spark, tables_dir), _fleet(spark, tables_dir))


def inverter_efficiency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.inverter_efficiency_daily(_lake(spark, tables_dir))


def string_imbalance(spark: SparkSession, tables_dir: str, ratio: float = 0.5) -> DataFrame:
    return E.string_imbalance(_lake(spark, tables_dir), _fleet(spark, tables_dir), ratio)


def clipping_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.clipping_share(_lake(spark, tables_dir))


def grid_frequency_excursions(spark: SparkSession, tables_dir: str, band: float = 0.2) -> DataFrame:
    return E.grid_frequency_excursions(_lake(spark, tables_dir), band)


def reporting_gaps(spark: SparkSession, tables_dir: str, threshold: int = 3600) -> DataFrame:
    return E.reporting_gaps(_lake(spark, tables_dir), threshold)


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.counter_resets(_lake(spark, tables_dir))


def lifetime_production_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An unbroken lifetime production series per device."""
    return E.lifetime_production_series(_lake(spark, tables_dir))


def battery_savings_monthly(spark: SparkSession, tables_dir: str, capacity_kwh: float = 10.0, max_hold: int = 1800) -> DataFrame:
    """Grid energy that a home battery would have saved each device per month."""
    return battery.battery_savings_monthly(_lake(spark, tables_dir), capacity_kwh, max_hold)


def device_state_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.device_state_episodes(_lake(spark, tables_dir))


def interpolate_power_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.interpolate_power_grid(_lake(spark, tables_dir))


def fleet_daily_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.fleet_daily_production(_totals(spark, tables_dir))


def site_monthly_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.site_monthly_production(_totals(spark, tables_dir), _fleet(spark, tables_dir))


def reconcile_monthly_vs_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.reconcile_monthly_vs_daily(_totals(spark, tables_dir))


def reconcile_daily_vs_intraday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.reconcile_daily_vs_intraday(_totals(spark, tables_dir), _lake(spark, tables_dir))


def capacity_factor_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.capacity_factor_monthly(_totals(spark, tables_dir), _fleet(spark, tables_dir))


def self_consumption_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.self_consumption_ratio(_totals(spark, tables_dir))


def rolling_7day_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.rolling_7day_production(_totals(spark, tables_dir))


def year_over_year_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.year_over_year_monthly(_totals(spark, tables_dir))


def top_devices_per_site_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.top_devices_per_site_month(_totals(spark, tables_dir), _fleet(spark, tables_dir))


def peer_yield_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.peer_yield_outliers(_totals(spark, tables_dir), _fleet(spark, tables_dir))


def performance_ratio_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly production against what the sunlight on each device's panels should have given."""
    panels, weather = table(spark, tables_dir, "panel_arrays"), table(spark, tables_dir, "site_weather")
    return TT.performance_ratio_monthly(_totals(spark, tables_dir), table(spark, tables_dir, "fleet"), panels, weather)


def yield_degradation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.yield_degradation_trend(_totals(spark, tables_dir), _fleet(spark, tables_dir))


def device_freshness(spark: SparkSession, tables_dir: str,
                     as_of: datetime = FL.DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    return FL.device_freshness(_fleet(spark, tables_dir), _lake(spark, tables_dir),
                               table(spark, tables_dir, "served_readings"), as_of)


def _realtime_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable, keyed realtime messages, without their metrics."""
    return decoded_topics(spark, tables_dir, ("raw_data",), "readings", metrics=[]).filter(F.col("reason").isNull())


def orphan_and_silent_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = E.valid(_lake(spark, tables_dir)).select("device_sn")
    messages = _realtime_messages(spark, tables_dir).select("device_sn")
    return FL.orphan_and_silent_devices(_fleet(spark, tables_dir), lake.unionByName(messages))


def topic_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate publish-delay percentiles of realtime messages per UTC day of publishing."""
    rows = _realtime_messages(spark, tables_dir).select(
        timestamp_utc_date("published_at").alias("day"),
        (F.unix_seconds("published_at") - F.col("collection_time")).alias("delay"))
    pct = F.percentile_approx("delay", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("messages"), pct.alias("_p")).select(
        "day", "messages", *[F.col("_p")[i].cast("double").alias(n)
                             for i, n in enumerate(["p50_delay", "p95_delay", "p99_delay"])])


def daily_yield_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distribution of specific daily yield across the fleet, per day."""
    rows = TT.specific_yield(_totals(spark, tables_dir), _fleet(spark, tables_dir), 2).select(
        utc_date("collection_time").alias("day"), "yield")
    pct = F.percentile_approx("yield", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("devices"), pct.alias("_p")).select(
        "day", "devices", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p10_yield", "p50_yield", "p90_yield"])])


def approx_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices reporting realtime readings per UTC day of reading."""
    rows = _realtime_messages(spark, tables_dir).select(utc_date("collection_time").alias("day"), "device_sn")
    return rows.groupBy("day").agg(
        F.approx_count_distinct("device_sn", DISTINCT_RSD).cast("double").alias("active_devices"))


def peer_energy_loss_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TT.peer_energy_loss(_totals(spark, tables_dir), _fleet(spark, tables_dir))
