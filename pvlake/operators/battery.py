"""What a home battery would have saved: a simulation over each device's readings.

A battery's charge depends on every reading before it, but what one day does to it
is a short formula: add the day's surplus, then keep the result between two bounds.
Each day of a device is summed up so on its own, a table of one row per device and
day carries the charge from day to day, and each day is then simulated from the
charge it starts with.  A busy device is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.catalog import READING_KEY
from pvlake.functions.time import utc_date
from pvlake.operators.energy import POWER

CONSUMPTION = "total_consumption_power"
WATT_SECONDS_PER_KWH = 3_600_000


def daily_surpluses(lake: DataFrame, max_hold: int) -> DataFrame:
    """Per device and UTC day, ``surplus``: production less consumption in kWh between readings, in order.

    Both powers of a reading hold until the device's next one, ``max_hold`` seconds
    at most; a device's last reading counts for no time.  Readings of one time are
    one, with the greatest of each power; those without either power are left out.
    """
    rows = (lake.dropna(subset=[*READING_KEY, POWER, CONSUMPTION]).groupBy(*READING_KEY)
            .agg((F.max(POWER) - F.max(CONSUMPTION)).alias("watts")).withColumn("day", utc_date("collection_time")))
    days = rows.groupBy("device_sn", "day").agg(F.min("collection_time").alias("first"))
    days = days.withColumn("next_first", F.lead("first").over(Window.partitionBy("device_sn").orderBy("day"))).drop("first")
    within = Window.partitionBy("device_sn", "day").orderBy("collection_time")
    rows = rows.withColumn("next", F.lead("collection_time").over(within)).join(days, ["device_sn", "day"])
    until = F.coalesce("next", "next_first")
    held = F.when(until.isNull(), 0).otherwise(F.least(until - F.col("collection_time"), F.lit(max_hold)))
    in_order = F.array_sort(F.collect_list(F.struct("collection_time", (F.col("watts") * held / WATT_SECONDS_PER_KWH).alias("kwh"))))
    return rows.groupBy("device_sn", "day").agg(in_order["kwh"].alias("surplus"))


def _clamp(kwh: Column, capacity: float) -> Column:
    return F.least(F.lit(capacity), F.greatest(F.lit(0.0), kwh))


def _effect(surplus: Column, capacity: float) -> Column:
    """What a run of surpluses does to any charge: add ``shift``, then keep it from ``low`` to ``high``."""
    start = F.struct(F.lit(0.0).alias("shift"), F.lit(0.0).alias("low"), F.lit(capacity).alias("high"))
    return F.aggregate(surplus, start, lambda e, kwh: F.struct(
        (e["shift"] + kwh).alias("shift"), _clamp(e["low"] + kwh, capacity).alias("low"), _clamp(e["high"] + kwh, capacity).alias("high")))


def _charges(days: Column) -> Column:
    """The charge before the first day, which is none, and after each day in turn."""
    def after(charges: Column, day: Column) -> Column:
        charge = F.element_at(charges, -1) + day["effect"]["shift"]
        return F.concat(charges, F.array(F.least(day["effect"]["high"], F.greatest(day["effect"]["low"], charge))))
    return F.aggregate(days, F.array(F.lit(0.0)), after)


def _simulated(surplus: Column, charge: Column, capacity: float) -> Column:
    """``charge`` after a run of surpluses, with the energy ``bought`` and ``fed_in`` on the way."""
    start = F.struct(charge.alias("charge"), F.lit(0.0).alias("bought"), F.lit(0.0).alias("fed_in"))
    return F.aggregate(surplus, start, lambda s, kwh: F.struct(
        _clamp(s["charge"] + kwh, capacity).alias("charge"),
        (s["bought"] + F.greatest(F.lit(0.0), -(s["charge"] + kwh))).alias("bought"),
        (s["fed_in"] + F.greatest(F.lit(0.0), s["charge"] + kwh - capacity)).alias("fed_in")))


def battery_savings_monthly(lake: DataFrame, capacity_kwh: float = 10.0, max_hold: int = 1800) -> DataFrame:
    """Energy per device and UTC month that had to be bought without and with a battery, and was fed in with one.

    The battery has no losses, starts empty and keeps its charge over gaps and
    months; ``charge_kwh`` is what it holds at the end of the month.
    """
    capacity = float(capacity_kwh)
    days = daily_surpluses(lake, max_hold)
    effects = days.select("device_sn", F.struct("day", _effect(F.col("surplus"), capacity).alias("effect")).alias("d"))
    devices = effects.groupBy("device_sn").agg(F.array_sort(F.collect_list("d")).alias("days"))
    starts = (devices.select("device_sn", F.inline(F.arrays_zip(F.col("days.day").alias("day"), _charges(F.col("days")).alias("charge"))))
              .filter("day is not null"))
    deficits = F.aggregate("surplus", F.lit(0.0), lambda total, kwh: total + F.greatest(F.lit(0.0), -kwh))
    simulated = days.join(starts, ["device_sn", "day"]).select(
        "device_sn", "day", deficits.alias("deficits"), _simulated(F.col("surplus"), F.col("charge"), capacity).alias("end"))
    return simulated.groupBy("device_sn", F.trunc("day", "month").alias("month")).agg(
        F.sum("deficits").alias("bought_without_kwh"), F.sum("end.bought").alias("bought_kwh"),
        F.sum("end.fed_in").alias("fed_in_kwh"), F.max_by("end.charge", "day").alias("charge_kwh"))
