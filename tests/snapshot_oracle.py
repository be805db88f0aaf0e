"""A plain-Python statement of the snapshot contract, used to check the Spark operators
on small inputs row by row."""

from __future__ import annotations

import json

ENVELOPE = {"code": "s", "msg": "s", "success": "b", "requestId": "s", "deviceDataList": "a"}
DEVICE = {"deviceSn": "s", "deviceType": "s", "deviceState": "i", "collectionTime": "i", "dataList": "a"}
POINT = {"key": "s", "value": "s", "unit": "s"}


def _is_int(x):
    if isinstance(x, bool):
        return False
    if isinstance(x, int):
        return True
    if isinstance(x, str):
        t = x.strip()
        if t[:1] in "+-":
            t = t[1:]
        return t.isdigit() and t.isascii()
    return False


def _ok(x, kind):
    if kind == "s":
        return isinstance(x, str)
    if kind == "b":
        return isinstance(x, bool)
    if kind == "a":
        return isinstance(x, list)
    if kind == "i":
        return _is_int(x)
    raise ValueError(kind)


def _obj_ok(o, spec):
    if not isinstance(o, dict):
        return False
    if set(o) - set(spec) or set(spec) - set(o):
        return False
    return all(o[k] is not None and _ok(o[k], t) for k, t in spec.items())


def _num(s):
    try:
        float(s)
        return True
    except ValueError:
        return False


def classify(body, realtime_keys, required_keys):
    """Return (outcome, devices) where devices is a list of (sn, reasons, metrics)."""
    try:
        d = json.loads(body)
    except Exception:
        return "rejected", None
    if not _obj_ok(d, ENVELOPE):
        return "rejected", None
    for dev in d["deviceDataList"]:
        if not _obj_ok(dev, DEVICE):
            return "rejected", None
        for p in dev["dataList"]:
            if not _obj_ok(p, POINT):
                return "rejected", None
    if not d["success"]:
        return "skipped", None
    out = []
    for dev in d["deviceDataList"]:
        kept = [p for p in dev["dataList"] if p["key"] in realtime_keys]
        reasons = set()
        if any(not _num(p["value"]) for p in kept):
            reasons.add("bad_number")
        present = {p["key"] for p in kept}
        if any(k not in present for k in required_keys):
            reasons.add("missing_required")
        metrics = {}
        if not reasons:
            vals = {p["key"]: float(p["value"]) for p in kept}
            metrics = {k: vals.get(k, 0.0) for k in realtime_keys}
        out.append((dev["deviceSn"], sorted(reasons), metrics,
                    int(str(dev["deviceState"]).strip()), int(str(dev["collectionTime"]).strip())))
    return "accepted", out
