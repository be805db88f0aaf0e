"""New metrics and erased devices in deployed tables.  All bodies and serials are made up."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pvlake.catalog import DEFAULT_CATALOG as CAT
from pvlake.catalog import readings_schema
from pvlake.plans import upkeep
from pvlake.plans.common import table
from pvlake.sinks import live_tables as LT
from pvlake.sinks import tables as TB

JULY = 1782864000  # 2026-07-01, midnight UTC


def _device(sn, t, **values):
    points = {k: "1.5" for k in CAT.required_keys} | values
    return {"deviceSn": sn, "deviceType": "INVERTER", "deviceState": 1, "collectionTime": t,
            "dataList": [{"key": k, "value": v, "unit": ""} for k, v in points.items()]}


def _body(*devices, **more):
    return json.dumps({"code": "1", "msg": "ok", "success": True, "requestId": "r", "deviceDataList": devices} | more)


def test_new_metrics_fill_the_lake(spark):
    name = f"{LT.new_database(spark, 'test')}.lake_readings"
    held = [("A", JULY, 7.0), ("A", JULY, 8.0), ("A", JULY + 1, 7.0), ("B", JULY + 86400, 7.0), (None, None, None), (None, JULY, 7.0)]
    base = spark.createDataFrame(held, "device_sn string, collection_time long, rated_power double")
    lake = base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in readings_schema()])
    LT.create(TB.with_partitions(lake, TB.READINGS_PARTITIONS), name, ["lake_day"])
    one, two = "BatteryTemperature1", "BatteryTemperature2"
    bodies = [_body(_device("A", JULY, **{one: "20"})), _body(_device("A", JULY, **{one: "21"}), _device("A", JULY, **{two: "-3.5"})),
              _body(_device("A", JULY + 1, **{one: "9"})), _body(_device("A", JULY + 1)),  # the later reading has no new metric
              _body(_device("C", JULY + 5, **{one: "30", two: "31"})), _body(_device("B", JULY + 86400, **{one: "n/a"})), "{", _body()]
    responses = spark.createDataFrame(list(enumerate(bodies)), "seq long, body string")
    for _ in range(2):
        found = {tuple(r) for r in upkeep.add_metrics(responses, name, upkeep.BATTERY_METRICS).collect()}
        assert found == {("A", JULY, "battery_temperature2", -3.5), ("C", JULY + 5, "battery_temperature1", 30.0), ("C", JULY + 5, "battery_temperature2", 31.0)}
        rows = spark.table(name).select("device_sn", "collection_time", "rated_power", "battery_temperature1", "battery_temperature2", "source")
        assert Counter(map(tuple, rows.collect())) == Counter([
            ("A", JULY, 7.0, None, -3.5, None), ("A", JULY, 8.0, None, -3.5, None), *[(*r, None, None, None) for r in held[2:]],
            ("C", JULY + 5, 1.5, 30.0, 31.0, "realtime")])
    assert upkeep.add_metrics(responses.limit(0), name, upkeep.BATTERY_METRICS).count() == 0


@pytest.mark.parametrize("partitioned", [False, True])
def test_erasing_leaves_other_rows_alone(spark, odd, partitioned):
    serial = "1770000042"
    for source in ("panel_arrays", "lake_totals"):
        rows, parts = table(spark, odd, source), upkeep.DEVICE_TABLES[source] if partitioned else {}
        name = f"{LT.new_database(spark, 'test')}.{source}"
        LT.create(TB.with_partitions(rows, parts), name, list(parts))
        deleted, edited, left = upkeep.erase_from(spark, name, [serial])
        kept = rows.filter(~F.coalesce(F.col("device_sn").contains(serial), F.lit(False)))
        assert (deleted + left, edited, left) == (rows.count(), 0, kept.count())
        after = spark.table(name).select(*rows.columns)
        assert after.exceptAll(kept).count() == kept.exceptAll(after).count() == 0
