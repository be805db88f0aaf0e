"""Values that only look like JSON or numbers are set aside, and order of arrival is kept.  All rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pvlake.operators import models
from pvlake.operators import topics as TP
from pvlake.sinks.tables import touched_partitions

GOOD = {"device_sn": "A", "device_type": "INVERTER", "device_state": 1, "collection_time": 1779000000, "rated_power": 5.0}


ENDINGS = ["]", "}", ",", "] and more", ', "x"', "null", " and more", ', {"a": 1}', '{"a": 1}', "][", '"', "] // "]


@pytest.mark.parametrize(("value", "reason"), [
    (json.dumps(GOOD), None), (json.dumps(GOOD) + " and more", "malformed_json"), (json.dumps(GOOD) * 2, "malformed_json"),
    (str(GOOD), "malformed_json"), ("", "malformed_json"), (None, "malformed_json"), ("[1]", "malformed_json"), ("7", "malformed_json")])
def test_only_json_objects_decode(spark, value, reason):
    rows = TP.decode_messages(spark.createDataFrame([(1, "raw_data", value)], "seq long, topic string, value string")).collect()
    assert [r["reason"] for r in rows] == [reason]


def test_text_in_a_metric_is_null(spark):
    value = json.dumps({**GOOD, "rated_power": "NaN"})
    row = TP.decode_messages(spark.createDataFrame([(1, "raw_data", value)], "seq long, topic string, value string")).first()
    assert row["reason"] is None and row["rated_power"] is None


def test_decimal_text(spark):
    from pvlake.functions.contracts import DECIMAL_TEXT
    texts = {"1": True, "-1.5": True, " 2e3 ": True, ".5": True, "NaN": False, "Infinity": False, "1.5d": False, "3f": False, "": False, "n/a": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.col("t").rlike(DECIMAL_TEXT).alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts


def test_an_upsert_reads_combinations_of_partitions(spark):
    grid = spark.createDataFrame([(g, y) for g in (2, 3) for y in (2024, 2025)], "g int, y int")
    touched = spark.createDataFrame([(2, 2024), (3, 2025)], "g int, y int")
    assert sorted(map(tuple, grid.filter(touched_partitions(touched, ["g", "y"])).collect())) == [(2, 2024), (3, 2025)]
    assert grid.filter(touched_partitions(touched.limit(0), ["g", "y"])).count() == 0


def test_peers_are_the_other_devices(spark):
    fleet = spark.createDataFrame([(d, "S1", "UTC", 100.0) for d in "ABC"] + [("Z", "S2", "UTC", 100.0)], "device_sn string, site_code string, time_zone string, rated_power double")
    power = {"A": 10.0, "B": 60.0, "C": 80.0, "Z": 1.0}
    rows = [(d, 1779012000 + k, p) for d, p in power.items() for k in range(50 if d == "A" else 2)]
    found = models.power_anomalies(spark.createDataFrame(rows, "device_sn string, collection_time long, total_active_ac_output_power double"), fleet).collect()
    assert {r["device_sn"] for r in found} == {"A"} and {(r["expected_w"], r["peer_devices"]) for r in found} == {(70.0, 2)}
