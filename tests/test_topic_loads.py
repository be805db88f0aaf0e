"""Topic decoding and lake rebuilds against a plain-Python statement of the rules."""

from __future__ import annotations

import json
import math
import os
import re
from datetime import datetime, timezone

import duckdb
import pytest

from pvlake.catalog import DEFAULT_CATALOG as CAT
from pvlake.plans import lake as LK

PERIOD = {"h2_data": 2, "h3_data": 3, "h4_data": 4}
PATTERNS = {2: r"(\d{4})-(\d{1,2})-(\d{1,2})", 3: r"(\d{4})-(\d{1,2})", 4: r"(\d{4})"}


def _int(x, bits=64):
    return x if isinstance(x, int) and not isinstance(x, bool) and -2 ** (bits - 1) <= x < 2 ** (bits - 1) else None


def _num(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def _epoch(g, label):
    if not isinstance(label, str) or g not in PATTERNS:
        return None
    m = re.fullmatch(PATTERNS[g], label, flags=re.ASCII)
    if not m:
        return None
    parts = [int(v) for v in m.groups()] + [1] * (3 - len(m.groups()))
    try:
        return int(datetime(*parts, tzinfo=timezone.utc).timestamp())
    except ValueError:
        return None


def decode(seq, topic, value):
    """(reason, row) for one message; row holds the lake columns."""
    try:
        d = json.loads(value)
    except Exception:
        return "malformed_json", None
    if not isinstance(d, dict):
        return "malformed_json", None
    sn = d.get("device_sn") if isinstance(d.get("device_sn"), str) else None
    if sn is None:
        return "null_key", None
    g = _int(d.get("granularity"), 32)
    ct = d.get("collection_time")
    if topic in PERIOD:
        if g != PERIOD[topic]:
            return "bad_granularity", None
        t = _epoch(g, ct)
        metrics = CAT.period_columns
    elif topic == "raw_data":
        t = _int(ct)
        metrics = CAT.columns
    else:
        t = int(ct) if isinstance(ct, str) and re.fullmatch(r"[0-9]+", ct) else None
        metrics = CAT.columns
    if t is None:
        return "bad_time", None
    row = {"device_sn": sn, "device_type": d.get("device_type") if isinstance(d.get("device_type"), str) else None,
           "device_state": _int(d.get("device_state"), 32) if topic == "raw_data" else None,
           "collection_time": t, "granularity": None if topic == "raw_data" else g,
           "source": "realtime" if topic == "raw_data" else ("backfill" if topic == "h1_data" else None)}
    row.update({c: _num(d.get(c)) for c in metrics})
    return None, row


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def topics(request, data_root):
    d = os.path.join(data_root, request.param)
    rows = duckdb.connect().execute(f"select seq, topic, value from '{d}/topic_records.parquet'").fetchall()
    return d, [(s, t, *decode(s, t, v)) for s, t, v in rows]


def test_rejects(spark, topics):
    d, decoded = topics
    want = {(s, t, r) for s, t, r, _ in decoded if r is not None}
    got = {(r.seq, r.topic, r.reason) for r in LK.topic_decode_rejects(spark, d).collect()}
    assert got == want


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("kind", ["readings", "totals"])
def test_rebuild(spark, topics, kind):
    d, decoded = topics
    names = ("raw_data", "h1_data") if kind == "readings" else tuple(PERIOD)
    key = (lambda r: (r["device_sn"], r["collection_time"])) if kind == "readings" else \
        (lambda r: (r["device_sn"], r["granularity"], r["collection_time"]))
    best = {}
    for s, t, reason, row in decoded:
        if t in names and reason is None and (key(row) not in best or s > best[key(row)][0]):
            best[key(row)] = (s, row)
    job = LK.rebuild_readings_from_topics if kind == "readings" else LK.rebuild_totals_from_topics
    got = {key(r.asDict()): r.asDict() for r in job(spark, d).collect()}
    assert set(got) == set(best)
    for k, (_, row) in best.items():
        assert all(_same(got[k][c], v) for c, v in row.items()), k


def test_duplicate_keys(spark, topics):
    d, decoded = topics
    groups = {}
    for s, t, reason, row in decoded:
        if t in ("raw_data", "h1_data") and reason is None:
            groups.setdefault((row["device_sn"], row["collection_time"]), []).append((s, t, row))
    want = {}
    for k, items in groups.items():
        if len(items) > 1:
            versions = {tuple(sorted((c, repr(v)) for c, v in row.items())) for _, _, row in items}
            want[k] = (len(items), len(versions), min(s for s, _, _ in items), max(s for s, _, _ in items),
                       sorted({t for _, t, _ in items}))
    got = {(r.device_sn, r.collection_time): (r.messages, r.versions, r.first_seq, r.last_seq, list(r.topics))
           for r in LK.duplicate_key_report(spark, d).collect()}
    assert got == want


def test_late_arrivals(spark, topics):
    d, decoded = topics
    published = {s: p for s, p in duckdb.connect().execute(
        f"select seq, epoch(published_at) from '{d}/topic_records.parquet'").fetchall()}
    want = {(s, row["device_sn"], row["collection_time"], math.floor(published[s]) - row["collection_time"])
            for s, t, reason, row in decoded
            if t == "raw_data" and reason is None and math.floor(published[s]) - row["collection_time"] > 900}
    got = {(r.seq, r.device_sn, r.collection_time, r.delay_seconds) for r in LK.late_arrivals(spark, d).collect()}
    assert got == want


def test_period_label_epochs(spark, topics):
    d, _ = topics
    rows = duckdb.connect().execute(f"select topic, value from '{d}/topic_records.parquet'").fetchall()
    want = set()
    for t, v in rows:
        if t not in PERIOD:
            continue
        try:
            m = json.loads(v)
        except Exception:
            continue
        if not isinstance(m, dict):
            continue
        g, label = _int(m.get("granularity"), 32), m.get("collection_time")
        if g is None or not isinstance(label, str):
            continue
        want.add((g, label, _epoch(g, label)))
    got = {(r.granularity, r.label, r.epoch) for r in LK.period_label_epochs(spark, d).collect()}
    assert got == want
