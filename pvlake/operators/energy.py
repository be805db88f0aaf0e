"""Analytics over lake readings: energy, power, conversion, grid and string health.

All are aggregations keyed by (device, day) or (device, hour): map-side partial
aggregation, then one shuffle of one row per key and map task.  A hot device is
spread over its days.  The fleet registry joins by serial; adaptive execution
broadcasts it when its measured size is under the broadcast threshold and
shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.catalog import READING_KEY
from pvlake.functions.time import local_date, local_hour, utc_date
from pvlake.operators.keyed import keyed
from pvlake.operators.sequences import carry_forward, with_previous

POWER = "total_active_ac_output_power"
COUNTER = "total_active_production"
GRID_STEP = 300


def valid(lake: DataFrame) -> DataFrame:
    """Lake rows with a full key."""
    return keyed(lake, READING_KEY)


def _with_zone(lake: DataFrame, fleet: DataFrame) -> DataFrame:
    zones = fleet.select("device_sn", F.col("time_zone").alias("_zone"))
    return lake.join(zones, "device_sn", "left")


def device_daily_energy(lake: DataFrame, fleet: DataFrame) -> DataFrame:
    """Energy per device and local day from the lifetime counter (max - min)."""
    rows = _with_zone(valid(lake), fleet).select(
        "device_sn", local_date("collection_time", "_zone").alias("day"), "collection_time", COUNTER)
    return rows.groupBy("device_sn", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.when(F.count(COUNTER) >= 2, F.max(COUNTER) - F.min(COUNTER)).alias("energy_kwh"),
        F.min("collection_time").alias("first_time"),
        F.max("collection_time").alias("last_time"),
    )


def lifetime_production_series(lake: DataFrame) -> DataFrame:
    """Each device's lifetime production, unbroken across replaced meters and zero readings.

    A new meter starts where the counter falls below half of the reading before;
    smaller falls are corrections.  The series is the greatest counter so far on the
    meter, plus the greatest of each earlier meter.

    Readings are only ordered within a device's UTC day.  What a day adds to the
    series depends on earlier days through few values: the meters before it and the
    greatest counter of each.  Those come from a table of one row per device, day
    and meter, so a busy device is spread over as many tasks as it has days.
    """
    day, counter = utc_date("collection_time"), F.col("counter_kwh")
    rows = valid(lake).filter(F.col(COUNTER) > 0).groupBy(*READING_KEY).agg(F.max(COUNTER).alias("counter_kwh"))
    rows = with_previous(rows, "device_sn", "collection_time", ["counter_kwh"]).withColumn("day", day)
    replaced = F.coalesce(counter < F.col("prev_counter_kwh") / 2, F.lit(False)).cast("int")
    so_far = Window.partitionBy("device_sn", "day").orderBy("collection_time")
    rows = rows.withColumn("nth", F.sum(replaced).over(so_far)).select("device_sn", "day", "nth", "collection_time", "counter_kwh")

    days = rows.groupBy("device_sn", "day", "nth").agg(F.max(counter).alias("greatest"))
    # A day's first part goes on with the meter of the day before, unless a new meter starts the day.
    by_day = Window.partitionBy("device_sn").orderBy("day")
    new_meters = days.groupBy("device_sn", "day").agg(F.max("nth").alias("new")).select(
        "device_sn", "day", (F.sum("new").over(by_day) - F.col("new") + 1).alias("first_meter"))
    days = days.join(new_meters, ["device_sn", "day"]).withColumn("meter", (F.col("first_meter") + F.col("nth")).cast("int"))
    meters = days.groupBy("device_sn", "meter").agg(F.max("greatest").alias("total"))
    by_meter = Window.partitionBy("device_sn").orderBy("meter").rowsBetween(Window.unboundedPreceding, -1)
    meters = meters.select("device_sn", "meter", F.coalesce(F.sum("total").over(by_meter), F.lit(0.0)).alias("earlier_meters"))
    before = Window.partitionBy("device_sn", "meter").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier_days", F.max("greatest").over(before)).join(meters, ["device_sn", "meter"])

    within = Window.partitionBy("device_sn", "day", "nth").orderBy("collection_time")
    greatest = F.greatest(F.max(counter).over(within), F.col("earlier_days"))
    return rows.join(days, ["device_sn", "day", "nth"]).select(
        "device_sn", "collection_time", "counter_kwh", "meter", (greatest + F.col("earlier_meters")).alias("lifetime_kwh"))


def peak_power_per_day(lake: DataFrame) -> DataFrame:
    """Peak AC output per device and UTC day, and the first time it occurred."""
    rows = valid(lake).filter(F.col(POWER).isNotNull())
    peak = F.max(F.struct(F.col(POWER).alias("p"), (-F.col("collection_time")).alias("t")))
    return rows.groupBy("device_sn", utc_date("collection_time").alias("day")).agg(
        peak.alias("_peak"), F.count(F.lit(1)).alias("readings")
    ).select("device_sn", "day", F.col("_peak.p").alias("peak_w"),
             (-F.col("_peak.t")).alias("peak_time"), "readings")


def hourly_power_profile(lake: DataFrame, fleet: DataFrame) -> DataFrame:
    """Mean AC output per device and local hour of day."""
    rows = _with_zone(valid(lake).filter(F.col(POWER).isNotNull()), fleet)
    return rows.groupBy("device_sn", local_hour("collection_time", "_zone").alias("hour")).agg(
        F.avg(POWER).alias("avg_power_w"), F.count(F.lit(1)).alias("readings"))


def inverter_efficiency_daily(lake: DataFrame) -> DataFrame:
    """Daily AC output over DC input, over readings with all strings reported."""
    dc_cols = [f"dc_power_pv{i}" for i in range(1, 9)]
    dc = sum((F.col(c) for c in dc_cols[1:]), F.col(dc_cols[0]))
    complete = F.col(POWER).isNotNull()
    for c in dc_cols:
        complete = complete & F.col(c).isNotNull()
    rows = valid(lake).select("device_sn", "collection_time", POWER, dc.alias("_dc"), complete.alias("_ok"))
    rows = rows.filter(F.col("_ok") & (F.col("_dc") > 0))
    return rows.groupBy("device_sn", utc_date("collection_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(POWER).alias("ac_w_sum"), F.sum("_dc").alias("dc_w_sum")
    ).withColumn("efficiency", F.col("ac_w_sum") / F.col("dc_w_sum"))


def string_imbalance(lake: DataFrame, fleet: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Per device, day and active string: readings considered and those where it was weak.

    A string is weak in a reading when it delivers less than ``ratio`` times the
    mean of the device's active strings (readings with a mean of 100 W or more).
    """
    strings = fleet.select("device_sn", F.col("pv_strings").alias("_k"))
    rows = valid(lake).join(strings, "device_sn", "inner")
    powers = F.slice(F.array(*[F.col(f"dc_power_pv{i}") for i in range(1, 9)]), 1, F.col("_k"))
    rows = rows.select("device_sn", "collection_time", powers.alias("_p"), "_k")
    mean = F.aggregate("_p", F.lit(0.0), lambda acc, x: acc + x) / F.col("_k")
    rows = rows.filter((F.col("_k") >= 1) & F.forall("_p", lambda x: x.isNotNull())).withColumn("_m", mean)
    rows = rows.filter(F.col("_m") >= 100)
    per_string = rows.select(
        "device_sn", utc_date("collection_time").alias("day"), "_m",
        F.posexplode("_p").alias("_i", "_v"),
    )
    return per_string.groupBy("device_sn", "day", (F.col("_i") + 1).cast("int").alias("string_no")).agg(
        F.count(F.lit(1)).alias("considered"),
        F.count(F.when(F.col("_v") < F.lit(ratio) * F.col("_m"), 1)).alias("weak"),
    ).withColumn("weak_share", F.col("weak") / F.col("considered"))


def clipping_share(lake: DataFrame, limit: float = 0.98) -> DataFrame:
    """Share of readings per device and day at or above ``limit`` of rated power."""
    rows = valid(lake).filter(F.col(POWER).isNotNull() & (F.col("rated_power") > 0))
    clipped = F.col(POWER) >= F.lit(limit) * F.col("rated_power")
    return rows.groupBy("device_sn", utc_date("collection_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(clipped, 1)).alias("clipped")
    ).withColumn("clipped_share", F.col("clipped") / F.col("readings"))


def grid_frequency_excursions(lake: DataFrame, band: float = 0.2) -> DataFrame:
    """Readings per device and day whose frequency strays more than ``band`` Hz from nominal."""
    f = F.col("ac_output_frequency_r")
    rows = valid(lake).filter(f > 0)
    nominal = F.when(f < 55, F.lit(50.0)).otherwise(F.lit(60.0))
    return rows.groupBy("device_sn", utc_date("collection_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.abs(f - nominal) > band, 1)).alias("excursions"),
        F.min(f).alias("min_hz"),
        F.max(f).alias("max_hz"),
    )


def reporting_gaps(lake: DataFrame, threshold: int = 3600) -> DataFrame:
    """Consecutive realtime readings of a device more than ``threshold`` seconds apart."""
    times = valid(lake).filter(F.col("source") == "realtime").select("device_sn", "collection_time").distinct()
    pairs = with_previous(times, "device_sn", "collection_time", [])
    gap = F.col("collection_time") - F.col("prev_collection_time")
    return pairs.filter(gap > threshold).select(
        "device_sn", F.col("prev_collection_time").alias("gap_start"),
        F.col("collection_time").alias("gap_end"), gap.alias("gap_seconds"))


def counter_resets(lake: DataFrame) -> DataFrame:
    """Readings whose lifetime counter is below the device's previous reading."""
    rows = valid(lake).filter(F.col(COUNTER).isNotNull()).select("device_sn", "collection_time", COUNTER)
    pairs = with_previous(rows, "device_sn", "collection_time", [COUNTER])
    return pairs.filter(F.col(COUNTER) < F.col(f"prev_{COUNTER}")).select(
        "device_sn", "collection_time", F.col("prev_collection_time").alias("previous_time"),
        F.col(f"prev_{COUNTER}").alias("previous_value"), F.col(COUNTER).alias("value"))


def device_state_episodes(lake: DataFrame) -> DataFrame:
    """Maximal runs of equal operating state per device, from realtime readings."""
    rows = valid(lake).filter((F.col("source") == "realtime") & F.col("device_state").isNotNull()).select(
        "device_sn", "collection_time", "device_state")
    pairs = with_previous(rows, "device_sn", "collection_time", ["device_state"])
    starts = pairs.withColumn(
        "_start", F.when(~F.col("device_state").eqNullSafe(F.col("prev_device_state")), F.col("collection_time")))
    marked = carry_forward(starts, "device_sn", "collection_time", "_start", "start_time")
    return marked.groupBy("device_sn", "start_time").agg(
        F.first("device_state").alias("device_state"),
        F.max("collection_time").alias("end_time"),
        F.count(F.lit(1)).alias("readings"),
    ).select("device_sn", "device_state", "start_time", "end_time", "readings")


def interpolate_power_grid(lake: DataFrame, step: int = GRID_STEP) -> DataFrame:
    """AC output resampled per device onto epochs divisible by ``step``, linearly interpolated.

    Each pair of consecutive readings yields the grid points after the first and
    up to the second; a device's first reading yields its own point when it falls
    on the grid.
    """
    rows = valid(lake).filter(F.col(POWER).isNotNull()).select("device_sn", "collection_time", POWER)
    pairs = with_previous(rows, "device_sn", "collection_time", [POWER])
    t0, t1 = F.col("prev_collection_time"), F.col("collection_time")
    p0, p1 = F.col(f"prev_{POWER}"), F.col(POWER)
    first_point = (F.floor(t0 / step) + 1) * step
    grid = F.when(
        t0.isNull(),
        F.when(F.pmod(t1, F.lit(step)) == 0, F.array(t1)).otherwise(F.array().cast("array<bigint>")),
    ).otherwise(
        F.when(first_point <= t1, F.sequence(first_point.cast("long"), t1, F.lit(step).cast("long")))
        .otherwise(F.array().cast("array<bigint>"))
    )
    points = pairs.select("device_sn", t0.alias("t0"), t1.alias("t1"), p0.alias("p0"), p1.alias("p1"),
                          F.explode(grid).alias("grid_time"))
    on_reading = F.col("grid_time") == F.col("t1")
    power = F.when(on_reading, F.col("p1")).otherwise(
        F.col("p0") + (F.col("p1") - F.col("p0")) * (F.col("grid_time") - F.col("t0")) / (F.col("t1") - F.col("t0")))
    bracket = F.when(on_reading, F.lit(0)).otherwise(F.col("t1") - F.col("t0"))
    return points.select("device_sn", "grid_time", power.alias("power_w"), bracket.cast("long").alias("bracket_seconds"))
