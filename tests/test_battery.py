"""The battery simulation against a plain loop over each device's readings.  All rows are made up."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest

from pvlake.operators.battery import battery_savings_monthly

JUNE_29 = 1782691200  # 2026-06-29, midnight UTC
SCHEMA = "device_sn string, collection_time long, total_active_ac_output_power double, total_consumption_power double"


def _plain(rows, capacity, max_hold):
    devices, found = {}, {}
    for sn, t, made, used in rows:
        if None not in (sn, t, made, used):
            old = devices.setdefault(sn, {}).get(t, (made, used))
            devices[sn][t] = (max(old[0], made), max(old[1], used))
    for sn, times in devices.items():
        charge, order = 0.0, sorted(times)
        for t, after in zip(order, [*order[1:], None]):
            kwh = (times[t][0] - times[t][1]) * (0 if after is None else min(after - t, max_hold)) / 3.6e6
            month = found.setdefault((sn, datetime.fromtimestamp(t, timezone.utc).date().replace(day=1)), [0.0] * 4)
            month[0] += max(0.0, -kwh)
            month[1] += max(0.0, -(charge + kwh))
            month[2] += max(0.0, charge + kwh - capacity)
            charge = month[3] = min(capacity, max(0.0, charge + kwh))
    return found


@pytest.mark.parametrize(("capacity", "max_hold"), [(10, 1800), (0.5, 7200), (0, 1800)])
def test_savings_match_a_plain_simulation(spark, capacity, max_hold):
    rng, rows = random.Random(3), []
    for sn, n in (("busy", 3000), ("B", 60), ("one", 1)):
        t = JUNE_29 + rng.randrange(9999)
        for _ in range(n):
            t += rng.choice([5, 60, 900, 3600]) if rng.random() < .99 else 40 * 3600
            rows.append((sn, t, float(rng.randrange(9000)), float(rng.randrange(9000))))
    rows += [rows[7], (*rows[8][:2], 9999.0, 0.0), (None, JUNE_29, 1.0, 1.0), ("B", None, 1.0, 1.0), ("C", JUNE_29, None, 1.0), ("C", JUNE_29, 1.0, None)]
    found = {tuple(r[:2]): r[2:] for r in battery_savings_monthly(spark.createDataFrame(rows, SCHEMA), capacity, max_hold).collect()}
    wanted = _plain(rows, capacity, max_hold)
    assert found.keys() == wanted.keys() and len(found) > 4
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values, abs=1e-6)


def test_no_readings_no_savings(spark):
    assert battery_savings_monthly(spark.createDataFrame([], SCHEMA)).count() == 0
