"""Analytics over the vendor's period totals (daily, monthly, yearly energy).

Groups are (day), (site, month), (device, month) or (device): one row per device
and period at most, so every group is small; the largest input, daily totals, is
aggregated map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.functions.time import utc_date

PRODUCTION = "total_active_production"


def of_granularity(totals: DataFrame, g: int, *non_null: str) -> DataFrame:
    cond = F.col("granularity") == g
    for c in non_null:
        cond = cond & F.col(c).isNotNull()
    return totals.filter(cond)


def site_of(code) -> Column:
    """Site codes compare trimmed and upper-cased."""
    return F.upper(F.trim(F.col(code) if isinstance(code, str) else code))


def fleet_daily_production(totals: DataFrame) -> DataFrame:
    """Fleet-wide daily sums of the four energy columns."""
    rows = of_granularity(totals, 2, "device_sn", "collection_time")
    return rows.groupBy(utc_date("collection_time").alias("day")).agg(
        F.count_distinct(F.when(F.col(PRODUCTION).isNotNull(), F.col("device_sn"))).alias("devices"),
        F.sum(PRODUCTION).alias("production_kwh"),
        F.sum("total_grid_feed_in").alias("feed_in_kwh"),
        F.sum("total_consumption").alias("consumption_kwh"),
        F.sum("total_energy_purchased").alias("purchased_kwh"),
    )


def site_monthly_production(totals: DataFrame, fleet: DataFrame) -> DataFrame:
    """Monthly production and rated capacity per site, from monthly totals."""
    reg = fleet.select("device_sn", site_of("site_code").alias("site"), "rated_power")
    rows = of_granularity(totals, 3, "collection_time").join(reg, "device_sn", "inner")
    per_device = rows.groupBy("site", utc_date("collection_time").alias("month"), "device_sn", "rated_power").agg(
        F.sum(PRODUCTION).alias("_p"), F.count(PRODUCTION).alias("_n"))
    has = F.col("_n") > 0
    return per_device.groupBy("site", "month").agg(
        F.count(F.when(has, 1)).alias("devices"),
        F.sum(F.when(has, F.col("_p"))).alias("production_kwh"),
        F.sum(F.when(has, F.col("rated_power") / 1000)).alias("rated_kw"),
    )


def reconcile_monthly_vs_daily(totals: DataFrame) -> DataFrame:
    """Each monthly total against the sum of the device's daily totals in that month."""
    base = ("device_sn", "collection_time", PRODUCTION)
    monthly = of_granularity(totals, 3, *base).select(
        "device_sn", utc_date("collection_time").alias("month"), F.col(PRODUCTION).alias("monthly_kwh"))
    daily = of_granularity(totals, 2, *base).groupBy(
        "device_sn", F.trunc(utc_date("collection_time"), "month").alias("month")
    ).agg(F.sum(PRODUCTION).alias("daily_sum_kwh"), F.count(F.lit(1)).alias("days"))
    return monthly.join(daily, ["device_sn", "month"], "inner").select(
        "device_sn", "month", "monthly_kwh", "daily_sum_kwh", "days",
        (F.col("monthly_kwh") - F.col("daily_sum_kwh")).alias("diff_kwh"))


def reconcile_daily_vs_intraday(totals: DataFrame, lake: DataFrame) -> DataFrame:
    """Each daily total against the rise of the lifetime counter over the same UTC day."""
    daily = of_granularity(totals, 2, "device_sn", "collection_time", PRODUCTION).select(
        "device_sn", utc_date("collection_time").alias("day"), F.col(PRODUCTION).alias("daily_kwh"))
    counters = lake.filter(F.col("device_sn").isNotNull() & F.col("collection_time").isNotNull()
                           & F.col(PRODUCTION).isNotNull())
    rises = counters.groupBy("device_sn", utc_date("collection_time").alias("day")).agg(
        (F.max(PRODUCTION) - F.min(PRODUCTION)).alias("counter_delta_kwh"),
        F.count(F.lit(1)).alias("readings"),
    ).filter(F.col("readings") >= 2)
    return daily.join(rises, ["device_sn", "day"], "inner").select(
        "device_sn", "day", "daily_kwh", "counter_delta_kwh", "readings",
        (F.col("daily_kwh") - F.col("counter_delta_kwh")).alias("diff_kwh"))


def _hours_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month)) * 24


def capacity_factor_monthly(totals: DataFrame, fleet: DataFrame) -> DataFrame:
    """Monthly production against rated power running the whole month."""
    reg = fleet.filter(F.col("rated_power") > 0).select("device_sn", "rated_power")
    rows = of_granularity(totals, 3, "device_sn", "collection_time", PRODUCTION).join(reg, "device_sn")
    month = utc_date("collection_time")
    return rows.select(
        "device_sn", month.alias("month"), F.col(PRODUCTION).alias("production_kwh"),
        (F.col(PRODUCTION) / (F.col("rated_power") / 1000 * _hours_in_month(month))).alias("capacity_factor"))


def self_consumption_ratio(totals: DataFrame) -> DataFrame:
    """Monthly share of production consumed on site rather than fed to the grid."""
    rows = of_granularity(totals, 3, "device_sn", "collection_time")
    p, f = F.col(PRODUCTION), F.col("total_grid_feed_in")
    ratio = F.when(p.isNotNull() & f.isNotNull() & (p != 0), (p - f) / p)
    return rows.select("device_sn", utc_date("collection_time").alias("month"), p.alias("production_kwh"),
                       f.alias("feed_in_kwh"), ratio.alias("self_consumption_ratio"))


def rolling_7day_production(totals: DataFrame) -> DataFrame:
    """Trailing seven-day production per device and day.

    The window runs per device over at most one row per calendar day, so its
    size is bounded by the calendar, not by the data volume.
    """
    daily = of_granularity(totals, 2, "device_sn", "collection_time", PRODUCTION).groupBy(
        "device_sn", utc_date("collection_time").alias("day")).agg(F.sum(PRODUCTION).alias("production_kwh"))
    daily = daily.withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("device_sn").orderBy("_d").rangeBetween(-6, 0)
    return daily.select("device_sn", "day", "production_kwh",
                        F.sum("production_kwh").over(w).alias("rolling_7d_kwh"),
                        F.count(F.lit(1)).over(w).alias("days_present"))


def year_over_year_monthly(totals: DataFrame) -> DataFrame:
    """Monthly production against the same month a year earlier."""
    rows = of_granularity(totals, 3, "device_sn", "collection_time", PRODUCTION).select(
        "device_sn", utc_date("collection_time").alias("month"), F.col(PRODUCTION).alias("production_kwh"))
    prev = rows.select("device_sn", F.add_months("month", 12).alias("month"),
                       F.col("production_kwh").alias("previous_kwh"))
    joined = rows.join(prev, ["device_sn", "month"], "inner")
    return joined.select("device_sn", "month", "production_kwh", "previous_kwh",
                         F.when(F.col("previous_kwh") != 0,
                                (F.col("production_kwh") - F.col("previous_kwh")) / F.col("previous_kwh"))
                         .alias("change_ratio"))


def top_devices_per_site_month(totals: DataFrame, fleet: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-producing devices of each site and month."""
    reg = fleet.select("device_sn", site_of("site_code").alias("site"))
    rows = of_granularity(totals, 3, "collection_time", PRODUCTION).join(reg, "device_sn").select(
        "site", utc_date("collection_time").alias("month"), "device_sn", F.col(PRODUCTION).alias("production_kwh"))
    w = Window.partitionBy("site", "month").orderBy(F.col("production_kwh").desc(), F.col("device_sn").asc())
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "site", "month", F.col("rank").cast("int").alias("rank"), "device_sn", "production_kwh")


def specific_yield(totals: DataFrame, fleet: DataFrame, g: int) -> DataFrame:
    reg = fleet.filter(F.col("rated_power") > 0).select("device_sn", site_of("site_code").alias("site"),
                                                         "rated_power")
    rows = of_granularity(totals, g, "collection_time", PRODUCTION).join(reg, "device_sn")
    return rows.withColumn("yield", F.col(PRODUCTION) / (F.col("rated_power") / 1000))


def peer_yield_outliers(totals: DataFrame, fleet: DataFrame, z_limit: float = 3.5) -> DataFrame:
    """Device-days whose specific yield is a robust outlier among the site's devices that day.

    Median and median absolute deviation per (site, day); the modified z-score is
    0.6745 (y - median) / MAD.  Groups are one site's devices on one day.
    """
    rows = specific_yield(totals, fleet, 2).select("site", utc_date("collection_time").alias("day"),
                                                     "device_sn", "yield")
    med = rows.groupBy("site", "day").agg(F.median("yield").alias("site_median"), F.count(F.lit(1)).alias("_n"))
    med = med.filter(F.col("_n") >= 3)
    dev = rows.join(med, ["site", "day"]).withColumn("_absdev", F.abs(F.col("yield") - F.col("site_median")))
    mad = dev.groupBy("site", "day").agg(F.median("_absdev").alias("_mad"))
    scored = dev.join(mad, ["site", "day"]).filter(F.col("_mad") > 0).withColumn(
        "z_score", F.lit(0.6745) * (F.col("yield") - F.col("site_median")) / F.col("_mad"))
    return scored.filter(F.abs("z_score") > z_limit).select(
        "site", "day", "device_sn", F.col("yield").alias("yield_kwh_per_kw"), "site_median", "z_score")


def yield_degradation_trend(totals: DataFrame, fleet: DataFrame, before_year: int = 2026) -> DataFrame:
    """Least-squares yearly change of specific yield per device, from yearly totals."""
    rows = specific_yield(totals, fleet, 4).withColumn("_year", F.year(utc_date("collection_time")))
    rows = rows.filter(F.col("_year") < before_year)
    return rows.groupBy("device_sn").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("yield").alias("mean_yield"),
        F.regr_slope("yield", F.col("_year").cast("double")).alias("slope_per_year"),
    ).filter(F.col("years") >= 3)


def peer_energy_loss(totals: DataFrame, fleet: DataFrame) -> DataFrame:
    """Energy each device lost per month against the other devices of its site on the same days.

    Expected is the median specific yield of the others times the device's own
    power; days with fewer than two others do not count.  With a site's yields in
    order, the others' middle values stand at most one place beside the site's
    own, so one window per (site, day) finds them for all devices at once.
    """
    group = Window.partitionBy("site", "day")
    ranked = (specific_yield(totals, fleet, 2).withColumn("day", utc_date("collection_time"))
              .withColumn("_at", F.row_number().over(group.orderBy("yield", "device_sn")))
              .withColumn("_others", F.count(F.lit(1)).over(group) - 1).filter("_others >= 2"))

    def of_others(place: Column) -> Column:
        """The yield at a place (from 1) of the order without the row itself."""
        here, after = (F.max(F.when(F.col("_at") == at, F.col("yield"))).over(group) for at in (place, place + 1))
        return F.when(F.col("_at") > place, here).otherwise(after)

    low, high = F.floor((F.col("_others") + 1) / 2), F.floor((F.col("_others") + 2) / 2)
    kilowatts = F.col("rated_power") / 1000
    days = ranked.withColumn("_expected", (of_others(low) + of_others(high)) / 2 * kilowatts)
    return days.groupBy("device_sn", F.trunc("day", "month").alias("month"), "site").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(PRODUCTION).alias("production_kwh"),
        F.sum("_expected").alias("expected_kwh"),
        F.sum(F.greatest(F.col("_expected") - F.col(PRODUCTION), F.lit(0.0))).alias("lost_kwh"))


def plane_irradiance(tilt: Column, azimuth: Column) -> Column:
    """Sunlight on panels, in W/m2, from an hour's weather: the direct beam at its angle and the sky's share.

    ``tilt`` is from the horizontal and ``azimuth`` clockwise from north, in degrees.
    """
    elevation, towards = F.radians("sun_elevation"), F.radians(F.col("sun_azimuth") - azimuth)
    angle = F.sin(elevation) * F.cos(F.radians(tilt)) + F.cos(elevation) * F.sin(F.radians(tilt)) * F.cos(towards)
    beam = F.when(F.col("sun_elevation") > 0, F.col("beam_irradiance")).when(F.col("sun_elevation").isNotNull() & F.col("beam_irradiance").isNotNull(), 0.0)
    return beam * F.when(angle > 0, angle).when(angle <= 0, 0.0) + F.col("diffuse_irradiance") * (1 + F.cos(F.radians(tilt))) / 2


def performance_ratio_monthly(totals: DataFrame, fleet: DataFrame, panels: DataFrame, weather: DataFrame) -> DataFrame:
    """Energy produced against what the sunlight on a device's own panels should have given, per month.

    Only whole days count: all 24 hours of weather, of each hour the last issue, and
    no unknown value of panels or weather.  Devices of a site share its weather, and
    most panels on a site face a few ways only, so sunlight is summed per site, day
    and direction before devices come in: a busy site costs no more than another.
    Weather is dealt out by site once, for its last issues, the join and the sums; the
    large tables are merged, since one of them held whole would fill a task's memory.
    """
    site = F.upper(F.trim("site_code"))
    latest = weather.repartition("site_code").groupBy("site_code", "hour_start").agg(F.max_by(F.struct("beam_irradiance", "diffuse_irradiance", "sun_elevation", "sun_azimuth"), "issued_at").alias("w"))
    latest = latest.select("site_code", F.to_date("hour_start").alias("day"), "w.*")
    strings = panels.join(fleet.select("device_sn", site.alias("site_code")), "device_sn")
    directions = strings.filter("tilt is not null and azimuth is not null").select("site_code", "tilt", "azimuth").distinct()
    light = plane_irradiance(F.col("tilt"), F.col("azimuth"))
    sunlight = latest.hint("merge").join(directions, "site_code").groupBy("site_code", "day", "tilt", "azimuth").agg(
        F.when((F.count("*") == 24) & (F.count(light) == 24), F.sum(light)).alias("sunlight")).filter("sunlight is not null")
    known = strings.groupBy("device_sn").agg(F.count("*").alias("strings"))
    expected = (strings.join(sunlight, ["site_code", "tilt", "azimuth"]).groupBy("device_sn", "day")
                .agg(F.sum(F.col("sunlight") * F.col("peak_power") / 1e6).alias("expected"), F.count("peak_power").alias("lit"))
                .join(known, "device_sn").filter("lit = strings"))
    produced = totals.filter("granularity = 2 and total_active_production is not null").select(
        "device_sn", utc_date("collection_time").alias("day"), F.col("total_active_production").alias("produced"))
    month = F.trunc("day", "month").alias("month")
    return (produced.hint("merge").join(expected, ["device_sn", "day"]).groupBy("device_sn", month)
            .agg(F.count("*").alias("days"), F.sum("produced").alias("production_kwh"), F.sum("expected").alias("expected_kwh"))
            .withColumn("performance_ratio", F.when(F.col("expected_kwh") != 0, F.col("production_kwh") / F.col("expected_kwh"))))
