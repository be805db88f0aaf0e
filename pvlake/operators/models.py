"""Learned views of the fleet: daily production forecasts, expected-power anomalies and
clusters of daily power profiles.

All three learn from aggregates: per device and day, per site, month and hour,
or per device and hour.  Those tables are bounded by the calendar and the fleet
size, not by the number of readings, which are reduced map-side first.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.functions.time import date_to_epoch, local_epoch, utc_date
from pvlake.operators.totals import PRODUCTION, of_granularity, site_of

FORECAST_START = date(2026, 7, 1)
FORECAST_END = date(2026, 7, 31)
MIN_TRAINING_DAYS = 30
LEVEL_DAYS = 28


def forecast_daily_production(totals: DataFrame, fleet: DataFrame, start: date = FORECAST_START,
                              end: date = FORECAST_END, min_rows: int = MIN_TRAINING_DAYS,
                              window: int = LEVEL_DAYS) -> DataFrame:
    """Daily production forecast per device for ``start``..``end`` from earlier daily totals.

    The forecast is the device's level: the mean of its last ``window`` daily
    totals before ``start``.  Four weeks smooth out the weather yet follow the
    season; on the fleet's own history this level beat two-week means, medians
    of two to six weeks and a seasonal factor from earlier years in absolute
    error.  Devices with fewer than ``min_rows`` training days get no forecast.
    Nothing at or after ``start`` is used.  The per-device window runs over one
    row per calendar day, so it is bounded by the calendar.
    """
    cutoff = date_to_epoch(F.lit(start))
    train = of_granularity(totals, 2, "device_sn", "collection_time", PRODUCTION).filter(
        F.col("collection_time") < cutoff).join(fleet.select("device_sn"), "device_sn", "left_semi")
    train = train.select("device_sn", "collection_time", F.col(PRODUCTION).alias("kwh"))
    w = Window.partitionBy("device_sn").orderBy(F.col("collection_time").desc())
    ranked = train.withColumn("_rn", F.row_number().over(w))
    model = ranked.groupBy("device_sn").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.when(F.col("_rn") <= window, F.col("kwh"))).alias("_level"))
    model = model.filter(F.col("_n") >= min_rows)
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return model.select("device_sn", F.explode(days).alias("day"),
                        F.greatest(F.coalesce(F.col("_level"), F.lit(0.0)), F.lit(0.0)).alias("predicted_kwh"))


def expected_power(lake: DataFrame, fleet: DataFrame) -> DataFrame:
    """Site-peer profile: median specific power (W per W rated) per site, month and local hour."""
    reg = fleet.filter(F.col("rated_power") > 0).select(
        "device_sn", site_of("site_code").alias("site"), F.col("rated_power").alias("_rated"),
        F.col("time_zone").alias("_zone"))
    rows = lake.filter(F.col("device_sn").isNotNull() & F.col("collection_time").isNotNull()
                       & F.col("total_active_ac_output_power").isNotNull()).join(reg, "device_sn")
    loc = local_epoch("collection_time", "_zone")
    rows = rows.select(
        "device_sn", "site", F.col("_rated").alias("rated_power"), "collection_time", "total_active_ac_output_power",
        F.month(utc_date(loc)).alias("month"), (F.pmod(loc, F.lit(86400)) / 3600).cast("int").alias("hour"),
        (F.col("total_active_ac_output_power") / F.col("_rated")).alias("specific"))
    return rows


def power_anomalies(lake: DataFrame, fleet: DataFrame, below: float = 0.5, min_expected: float = 0.05) -> DataFrame:
    """Readings whose AC output is under ``below`` times what site peers produce then.

    Each device has a median specific power per month and local hour; what is
    expected of a device is its rated power times the median of the *other*
    devices of its site, however often each reports.  Devices without such peers,
    and hours where peers produce under ``min_expected`` of rated power (night,
    dawn), are not judged.
    """
    rows = expected_power(lake, fleet)
    own = rows.groupBy("site", "month", "hour", "device_sn").agg(F.percentile_approx("specific", 0.5, 10_000).alias("typical"))
    place = Window.partitionBy("site", "month", "hour")
    # In order of size, the median of the others skips the device's own place.
    ranked = own.withColumn("_at", F.row_number().over(place.orderBy("typical", "device_sn")))
    sites = own.groupBy("site", "month", "hour").agg(F.sort_array(F.collect_list("typical")).alias("_all"))

    def other(k: Column) -> Column:
        return F.get("_all", (k + F.when(k >= F.col("_at") - 1, 1).otherwise(0)).cast("int"))

    n = F.size("_all") - 1
    profile = ranked.join(sites, ["site", "month", "hour"]).filter(n > 0).select(
        "site", "month", "hour", "device_sn", n.alias("peer_devices"),
        ((other(F.floor((n - 1) / 2)) + other(F.floor(n / 2))) / 2).alias("peer_specific"))
    scored = rows.join(profile, ["site", "month", "hour", "device_sn"]).withColumn(
        "expected_w", F.col("peer_specific") * F.col("rated_power"))
    flagged = scored.filter((F.col("peer_specific") >= min_expected)
                            & (F.col("total_active_ac_output_power") < F.lit(below) * F.col("expected_w")))
    return flagged.select(
        "device_sn", "site", "collection_time", F.col("total_active_ac_output_power").alias("power_w"),
        "expected_w", (F.col("total_active_ac_output_power") / F.col("expected_w")).alias("ratio"), "peer_devices")


def hourly_profiles(lake: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per device, mean AC output by local hour, scaled so the peak hour is 1."""
    zones = fleet.select("device_sn", F.col("time_zone").alias("_zone"))
    rows = lake.filter(F.col("device_sn").isNotNull() & F.col("collection_time").isNotNull()
                       & F.col("total_active_ac_output_power").isNotNull()).join(zones, "device_sn")
    loc = local_epoch("collection_time", "_zone")
    hourly = rows.groupBy("device_sn", (F.pmod(loc, F.lit(86400)) / 3600).cast("int").alias("hour")).agg(
        F.avg("total_active_ac_output_power").alias("p"))
    prof = hourly.groupBy("device_sn").agg(F.map_from_entries(F.collect_list(F.struct("hour", "p"))).alias("m"))
    vec = F.array(*[F.coalesce(F.col("m")[h], F.lit(0.0)) for h in range(24)])
    peak = F.array_max(vec)
    scaled = F.when(peak > 0, F.transform(vec, lambda x: x / peak)).otherwise(vec)
    return prof.select("device_sn", scaled.alias("profile"))


def profile_clusters(lake: DataFrame, fleet: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 200) -> DataFrame:
    """Cluster devices by normalised hourly profile with k-means, iterated to convergence.

    A tolerance of zero keeps Spark ML's k-means refining until no centroid moves,
    that is until assignments stop changing (reaching ``max_iter`` before
    is an error).  Each device row carries its cluster and its profile's peak hour.
    """
    profiles = hourly_profiles(lake, fleet)
    n = profiles.count()
    data = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, tol=0.0, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(data)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"clusters still change after {max_iter} iterations; raise max_iter")
    out = model.transform(data)
    return out.select("device_sn", F.col("cluster").cast("int").alias("cluster"),
                      (F.array_position("profile", F.array_max("profile")) - 1).cast("int").alias("peak_hour"),
                      "profile")
