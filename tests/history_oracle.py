"""A plain-Python statement of the history-response contract, used to check the Spark
operators on small inputs row by row."""

from __future__ import annotations

import json

TOP = ["code", "msg", "success", "requestId", "deviceSn", "deviceId", "deviceType", "granularity", "dataList"]


def _num(x):
    if isinstance(x, bool):
        return False
    if isinstance(x, (int, float)):
        return True
    if isinstance(x, str):
        try:
            float(x)
            return True
        except ValueError:
            return False
    return False


def body_ok(body, history_keys):
    try:
        d = json.loads(body)
    except Exception:
        return False
    if not isinstance(d, dict):
        return False
    for k in TOP:
        if k not in d or d[k] is None:
            return False
    if not isinstance(d["dataList"], list):
        return False
    for r in d["dataList"]:
        if not isinstance(r, dict) or set(r) != {"time", "itemList"}:
            return False
        if r["time"] is None or not isinstance(r["itemList"], list):
            return False
        for i in r["itemList"]:
            if not isinstance(i, dict) or set(i) - {"name", "key", "value", "unit"}:
                return False
            if any(v is None for v in i.values()) or "unit" not in i:
                return False
            k = i.get("name", i.get("key"))
            if k is None or k not in history_keys:
                return False
            if "value" in i and not _num(i["value"]):
                return False
    return True


def classify(rows, history_keys):
    """rows: dicts with seq, device_sn, granularity, start_label, end_label, chunk, status, body.

    Returns {seq: (outcome, period_loaded)} and the kept responses per period.
    """
    def req(r):
        return (r["device_sn"], r["granularity"], r["start_label"], r["end_label"], r["chunk"])

    best = {}
    for r in rows:
        k = req(r)
        if k not in best or r["seq"] > best[k]["seq"]:
            best[k] = r
    kept = {r["seq"] for r in best.values()}
    out = {}
    for r in rows:
        if r["seq"] not in kept:
            out[r["seq"]] = "superseded"
        elif r["status"] != 200:
            out[r["seq"]] = "failed_status"
        elif not body_ok(r["body"], history_keys):
            out[r["seq"]] = "rejected"
        else:
            out[r["seq"]] = "accepted"
    periods = {}
    for r in best.values():
        periods.setdefault(req(r)[:4], []).append(r)
    loaded = {p: (not any(out[r["seq"]] == "rejected" for r in rs)) and any(out[r["seq"]] == "accepted" for r in rs)
              for p, rs in periods.items()}
    return {r["seq"]: (out[r["seq"]], loaded[req(r)[:4]]) for r in rows}, periods, out, loaded


def merged_rows(rows, key_to_column, history_keys):
    """{(period, time): (seq, {column: value})} for loaded periods."""
    res, periods, out, loaded = classify(rows, history_keys)
    merged = {}
    for p, rs in periods.items():
        if not loaded[p]:
            continue
        seq = max(r["seq"] for r in rs)
        for r in sorted(rs, key=lambda r: (r["chunk"] or 0)):
            if out[r["seq"]] != "accepted":
                continue
            d = json.loads(r["body"])
            for rec in d["dataList"]:
                slot = merged.setdefault((p, str(rec["time"])), (seq, {}))
                for i in rec["itemList"]:
                    col = key_to_column[i.get("name", i.get("key"))]
                    slot[1][col] = float(i["value"]) if "value" in i else 0.0
    return merged
