"""Serving jobs: incremental and full syncs, high-water marks, time-chunk lifecycle,
lookups and audits of the serving copy against the lake.

The incremental sync reads the mark as one scalar aggregate and applies it as a
literal, so the filter reaches both scans: the lake side reads only new rows and
the serving side of the anti-join reads (almost) nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.catalog import READING_KEY, TOTALS_KEY, readings_schema, serving_schema, totals_schema
from pvlake.functions.time import SECONDS_PER_DAY, date_to_epoch
from pvlake.operators import lifecycle as LC
from pvlake.operators.keyed import high_water_mark, insert_if_absent, keyed, mark_value, rows_to_sync, with_time
from pvlake.plans.common import run_dir, table
from pvlake.plans.lake import SERVING_READINGS_PARTS, SERVING_TOTALS_PARTS, append_serving
from pvlake.sinks import live_tables as LT
from pvlake.sinks import tables as TB

READINGS, TOTALS = "served_readings", "served_totals"


def _appended(spark: SparkSession, rows: DataFrame, path: str, lake_schema, parts: dict) -> DataFrame:
    """Append ``rows`` to the serving table at ``path`` and return what was appended."""
    if rows.isEmpty():
        return spark.createDataFrame([], serving_schema(lake_schema))
    append_serving(rows, path, lake_schema, parts)
    return TB.read_table(spark, path, serving_schema(lake_schema), parts)


def sync_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy lake readings newer than the serving high-water mark into serving."""
    out = run_dir(spark, "sync_readings")
    lake = table(spark, tables_dir, "lake_readings")
    served = table(spark, tables_dir, "served_readings")
    rows = rows_to_sync(lake, served, READING_KEY, mark_value(served))
    return _appended(spark, rows, f"{out}/served_readings", readings_schema(), SERVING_READINGS_PARTS)


def totals_marks(served: DataFrame) -> dict[int, int]:
    """High-water mark per granularity 2, 3 and 4 (one aggregate row to the driver)."""
    row = served.agg(*[
        F.coalesce(F.max(F.when(F.col("granularity") == g, F.col("collection_time"))), F.lit(0)).alias(f"g{g}")
        for g in (2, 3, 4)
    ]).first()
    return {g: int(row[f"g{g}"]) for g in (2, 3, 4)}


def above_marks(marks: dict[int, int]):
    cond = None
    for g, m in marks.items():
        c = (F.col("granularity") == g) & (F.col("collection_time") > F.lit(m))
        cond = c if cond is None else cond | c
    return cond


def sync_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy lake totals newer than each granularity's serving mark into serving."""
    out = run_dir(spark, "sync_totals")
    lake = table(spark, tables_dir, "lake_totals")
    served = table(spark, tables_dir, "served_totals")
    above = above_marks(totals_marks(served))
    rows = keyed(lake, TOTALS_KEY).filter(above).dropDuplicates(TOTALS_KEY)
    fresh = with_time(insert_if_absent(rows, served.select(*TOTALS_KEY).filter(above), TOTALS_KEY))
    return _appended(spark, fresh, f"{out}/served_totals", totals_schema(), SERVING_TOTALS_PARTS)


def full_resync_readings(spark: SparkSession, tables_dir: str, as_of: datetime = LC.DEFAULT_AS_OF) -> DataFrame:
    """Copy every keyed lake reading serving lacks, skipping chunks retention would drop."""
    out = run_dir(spark, "full_resync_readings")
    cutoff = LC.readings_day_cutoff(as_of)
    day_end = (F.floor(F.col("collection_time") / 86400) + 1) * 86400
    lake = table(spark, tables_dir, "lake_readings").filter(day_end > F.lit(cutoff))
    served = table(spark, tables_dir, "served_readings")
    rows = rows_to_sync(lake, served, READING_KEY)
    return _appended(spark, rows, f"{out}/served_readings", readings_schema(), SERVING_READINGS_PARTS)


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sync mark of served_readings and of each served_totals granularity."""
    readings = table(spark, tables_dir, "served_readings").agg(
        F.lit("served_readings").alias("table_name"),
        F.lit(None).cast("int").alias("granularity"),
        high_water_mark().alias("mark"),
    )
    totals = table(spark, tables_dir, "served_totals").agg(F.array(*[
        F.struct(F.lit("served_totals").alias("table_name"), F.lit(g).alias("granularity"),
                 F.coalesce(F.max(F.when(F.col("granularity") == g, F.col("collection_time"))),
                            F.lit(0)).cast("long").alias("mark"))
        for g in (2, 3, 4)
    ]).alias("m")).select(F.inline("m"))
    return readings.unionByName(totals)


def _chunked(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    readings = LC.assign_chunks(table(spark, tables_dir, "served_readings"), "served_readings", totals=False)
    totals = LC.assign_chunks(table(spark, tables_dir, "served_totals"), "served_totals", totals=True)
    return readings, totals


def serving_time_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-empty time chunk of both serving tables."""
    readings, totals = _chunked(spark, tables_dir)
    return LC.chunk_counts(readings).unionByName(LC.chunk_counts(totals))


def deploy_serving(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Create the serving tables in a database of their own, partitioned by chunk; returns the database.

    Files are sorted by key and carry Bloom filters on the serial, so reading one
    device reads few pages.
    """
    database = LT.new_database(spark, job)
    for name, parts, key in ((READINGS, SERVING_READINGS_PARTS, READING_KEY), (TOTALS, SERVING_TOTALS_PARTS, TOTALS_KEY)):
        rows = TB.with_partitions(table(spark, tables_dir, name), parts)
        LT.create(rows, f"{database}.{name}", list(parts), options=LT.lookup_options("device_sn"), sort_by=key)
    return database


def stored_chunks(spark: SparkSession, name: str) -> DataFrame:
    """The chunks that a deployed serving table has partitions for: its partition columns, ``granularity`` and ``chunk_end``."""
    found = LT.partitions(spark, name)
    granularity = F.col("granularity") if "granularity" in found.columns else None
    _, end = LC.chunk_bounds(granularity, date_to_epoch(F.col("chunk_start")))
    return found.withColumns({"chunk_end": F.timestamp_seconds(end),
                              "granularity": F.lit(None).cast("int") if granularity is None else granularity})


def expire_chunks(spark: SparkSession, name: str, as_of: datetime = LC.DEFAULT_AS_OF) -> int:
    """Drop the expired chunks of a deployed serving table; returns how many.

    Whole partitions go, found in the catalog: no row is read, no kept file touched.
    """
    expired = LC.retention_actions(stored_chunks(spark, name), as_of).filter("action = 'drop'")
    return LT.drop_partitions(spark, name, expired.select(*LT.partitions(spark, name).columns))


def compact_chunks(spark: SparkSession, name: str, key: list[str], as_of: datetime = LC.DEFAULT_AS_OF) -> None:
    """Rewrite the cold chunks of a deployed serving table in place: few files, sorted by key, strongly compressed."""
    parts = LT.partitions(spark, name).columns
    cold = LC.cold_chunks(stored_chunks(spark, name), as_of).select(*parts)
    rows = spark.table(name).filter(TB.touched_partitions(cold, parts))
    LT.replace_partitions(rows.hint("rebalance", *parts).sortWithinPartitions(*parts, *key), name)


def apply_retention(spark: SparkSession, tables_dir: str, as_of: datetime = LC.DEFAULT_AS_OF) -> DataFrame:
    """Mark chunks ``keep`` or ``drop`` and delete the dropped ones from the deployed serving tables."""
    actions = LC.retention_actions(serving_time_chunks(spark, tables_dir), as_of)
    database = deploy_serving(spark, tables_dir, "apply_retention")
    for name in (READINGS, TOTALS):
        expire_chunks(spark, f"{database}.{name}", as_of)
    return actions


def compact_cold_chunks(spark: SparkSession, tables_dir: str, as_of: datetime = LC.DEFAULT_AS_OF) -> DataFrame:
    """List kept chunks old enough to compress and rewrite them in the deployed serving tables, after retention."""
    cold = LC.cold_chunks(serving_time_chunks(spark, tables_dir), as_of)
    database = deploy_serving(spark, tables_dir, "compact_cold_chunks")
    for name, key in ((READINGS, READING_KEY), (TOTALS, TOTALS_KEY)):
        expire_chunks(spark, f"{database}.{name}", as_of)
        compact_chunks(spark, f"{database}.{name}", key, as_of)
    return cold


def _day_digests(rows: DataFrame, side: str) -> DataFrame:
    """Per day chunk, the number of rows and two digests of all their lake columns."""
    columns = readings_schema().names
    return rows.groupBy("chunk_start").agg(F.struct(
        F.count("*"), F.bit_xor(F.xxhash64(*columns)), F.bit_xor(F.xxhash64(F.lit("again"), *columns))).alias(side))


def sync_changes(spark: SparkSession, lake: DataFrame, name: str, as_of: datetime = LC.DEFAULT_AS_OF) -> DataFrame:
    """Bring a deployed table of served readings up to the lake's present values.

    Both sides are digested by day in one scan each, and only days whose digests
    differ are compared row by row.  New keys are inserted, rows with any other
    value replaced whole; expired days and rows that the lake lacks stay as they
    are.  Of a key held twice by the lake either row is taken.  Only days with a
    row to write are written.  Returns the written rows with their ``action``.
    """
    columns = readings_schema().names
    first_day = LC.readings_day_cutoff(as_of) // SECONDS_PER_DAY
    current = keyed(lake, READING_KEY).select(*columns).filter(F.col("collection_time") >= first_day * SECONDS_PER_DAY)
    wanted = TB.with_partitions(with_time(current), SERVING_READINGS_PARTS)
    served = spark.table(name).filter(F.col("chunk_start") >= F.date_from_unix_date(F.lit(first_day)))
    differing = _day_digests(wanted, "lake").join(_day_digests(served, "served"), "chunk_start", "left").filter("not lake <=> served")
    days = TB.touched_partitions(differing, ["chunk_start"])

    old = served.filter(days).select(*READING_KEY, F.struct(*columns).alias("old"))
    rows = wanted.filter(days).dropDuplicates(READING_KEY).join(old, READING_KEY, "left")
    action = F.when(F.col("old").isNull(), "insert").when(~F.equal_null(F.struct(*columns), F.col("old")), "replace")
    path = f"{run_dir(spark, 'sync_changes')}/changes"
    rows.select(action.alias("action"), *spark.table(name).columns).filter("action is not null").write.parquet(path)
    changes = spark.read.parquet(path)
    if not changes.isEmpty():
        LT.merge_rows(name, changes.drop("action"), READING_KEY, ["chunk_start"])
    return changes.select("action", "time", *columns)


def sync_changed_readings(spark: SparkSession, tables_dir: str, as_of: datetime = LC.DEFAULT_AS_OF) -> DataFrame:
    """Sync late and corrected lake readings into the deployed serving table, rewriting only the days that differ."""
    database = deploy_serving(spark, tables_dir, "sync_changed_readings")
    return sync_changes(spark, table(spark, tables_dir, "lake_readings"), f"{database}.{READINGS}", as_of)


def device_lookup(spark: SparkSession, tables_dir: str, serial: str = "1770000042",
                  from_time: datetime | None = None, to_time: datetime | None = None) -> DataFrame:
    """One device's serving readings, optionally in ``[from_time, to_time)``.

    The predicates reach the Parquet scan; on a table sorted by key they skip
    row groups by their statistics.
    """
    return device_rows(table(spark, tables_dir, "served_readings"), serial, from_time, to_time)


def device_rows(served: DataFrame, serial: str, from_time: datetime | None = None, to_time: datetime | None = None) -> DataFrame:
    """The rows of one device, optionally in ``[from_time, to_time)``."""
    rows = served.filter(F.col("device_sn") == F.lit(serial))
    if from_time is not None:
        rows = rows.filter(F.col("time") >= F.lit(from_time))
    if to_time is not None:
        rows = rows.filter(F.col("time") < F.lit(to_time))
    return rows


def serving_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake keys that serving's constraints would refuse: null parts or repeats."""
    lake = table(spark, tables_dir, "lake_readings")
    counts = lake.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("row_count"))
    problem = (
        F.when(F.col("device_sn").isNull() | F.col("collection_time").isNull(), F.lit("null_key"))
        .when(F.col("row_count") > 1, F.lit("duplicate_key"))
    )
    return counts.select(*READING_KEY, problem.alias("problem"), "row_count").filter(F.col("problem").isNotNull())


def lake_serving_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys missing on either side, or whose other columns differ (nulls equal)."""
    schema = readings_schema()
    others = [c for c in schema.names if c not in READING_KEY]
    lake = keyed(table(spark, tables_dir, "lake_readings"), READING_KEY).select(
        *READING_KEY, F.lit(True).alias("_in_lake"), *[F.col(c).alias(f"l_{c}") for c in others])
    served = keyed(table(spark, tables_dir, "served_readings"), READING_KEY).select(
        *READING_KEY, F.lit(True).alias("_in_serving"), *[F.col(c).alias(f"s_{c}") for c in others])
    joined = lake.join(served, READING_KEY, "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in others
    ]))
    status = (
        F.when(F.col("_in_serving").isNull(), F.lit("missing_in_serving"))
        .when(F.col("_in_lake").isNull(), F.lit("missing_in_lake"))
        .when(F.size(differing) > 0, F.lit("differs"))
    )
    result = joined.select(*READING_KEY, status.alias("status"),
                           F.when(status == "differs", differing)
                           .otherwise(F.array().cast("array<string>")).alias("differing_columns"))
    return result.filter(F.col("status").isNotNull())


def served_totals_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals missing on either side, frozen in serving at a smaller figure, or otherwise different."""
    others = [c for c in totals_schema().names if c not in TOTALS_KEY]
    lake, served = (keyed(table(spark, tables_dir, name), TOTALS_KEY).select(*TOTALS_KEY, F.struct(*others).alias(side))
                    for name, side in (("lake_totals", "_lake"), ("served_totals", "_served")))
    lake_kwh, served_kwh = F.col("_lake.total_active_production"), F.col("_served.total_active_production")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_lake.{c}").eqNullSafe(F.col(f"_served.{c}")), F.lit(c)) for c in others]))
    both = F.col("_lake").isNotNull() & F.col("_served").isNotNull()
    status = (F.when(F.col("_served").isNull(), "missing_in_serving").when(F.col("_lake").isNull(), "missing_in_lake")
              .when(served_kwh < lake_kwh, "frozen").when(F.size(differing) > 0, "differs"))
    return (lake.join(served, TOTALS_KEY, "full_outer")
            .select(*TOTALS_KEY, status.alias("status"), lake_kwh.alias("lake_kwh"), served_kwh.alias("served_kwh"),
                    F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("differing_columns"))
            .filter("status is not null"))


def rollup_expiring_readings(spark: SparkSession, tables_dir: str, as_of: datetime = LC.DEFAULT_AS_OF) -> DataFrame:
    """Hourly summary of the readings that retention would drop, in a table of its own that retention leaves alone."""
    out = run_dir(spark, "rollup_expiring_readings")
    _, end = LC.chunk_bounds(None, F.unix_seconds("time"))
    expiring = table(spark, tables_dir, "served_readings").filter(LC.expired(F.lit(None).cast("int"), end, as_of))
    LC.hourly_summary(expiring).write.parquet(f"{out}/hourly_readings")
    return spark.read.parquet(f"{out}/hourly_readings")


def refresh_served_totals(spark: SparkSession, tables_dir: str, as_of: datetime = LC.DEFAULT_AS_OF) -> DataFrame:
    """Serving totals with the lake's present values, last write winning.

    Open periods grow until they close; this replaces what serving holds of them.
    Lake rows in chunks that retention drops are left out; serving rows that the
    lake lacks stay.  Returns the refreshed table.
    """
    out = run_dir(spark, "refresh_served_totals")
    schema, granularity = serving_schema(totals_schema()), F.col("granularity")
    rows = with_time(keyed(table(spark, tables_dir, "lake_totals"), TOTALS_KEY).filter(granularity.isin(2, 3, 4)).dropDuplicates(TOTALS_KEY))
    _, end = LC.chunk_bounds(granularity, F.unix_seconds("time"))
    served = table(spark, tables_dir, "served_totals").select(*schema.names)
    rows = rows.filter(~LC.expired(granularity, end, as_of))
    old = served.select(*TOTALS_KEY, F.struct(*schema.names).alias("old"))
    changed = rows.join(old, TOTALS_KEY, "left").filter(~F.equal_null(F.struct(*schema.names), F.col("old"))).select(*schema.names).persist()
    try:
        return TB.upsert_snapshot(served, changed, f"{out}/served_totals", schema, SERVING_TOTALS_PARTS, TOTALS_KEY)
    finally:
        changed.unpersist()
