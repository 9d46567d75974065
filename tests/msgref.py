"""Brute-force reference for purchase message validation, written with ``json``."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
NUMERIC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
PAYLOAD = ["type", "game_id", "game_name", "platform", "genre", "publisher", "unit_price", "quantity",
           "total_price", "currency", "region"]


def _iso(text):
    if not ISO.match(text):
        return None
    t = text.replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    elif not re.search(r"[+-]\d{2}(:?\d{2})?$", t[10:]):
        t += "+00:00"
    t = re.sub(r"([+-]\d{2})(\d{2})$", r"\1:\2", t)
    t = re.sub(r"([+-]\d{2})$", r"\1:00", t)
    try:
        return dt.datetime.fromisoformat(t).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def classify(data):
    """Return (reason, landed_row_or_None)."""
    try:
        o = json.loads(data)
    except Exception:
        return "malformed_json", None
    if not isinstance(o, dict):
        return "malformed_json", None
    if "healthcheck" in o:
        return "healthcheck", None
    if o.get("event_id") is None or not isinstance(o.get("payload"), dict):
        return "missing_field", None
    ts = None
    if "event_ts" in o:
        t = o["event_ts"]
        if t is None or t == "" or (_is_num(t) and t == 0):
            ts = None
        elif _is_num(t):
            ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(t * 1000))
        elif isinstance(t, str) and _iso(t) is not None:
            ts = _iso(t)
        else:
            return "bad_timestamp", None
    p = o["payload"]
    q = p.get("quantity")
    if q is not None and not ((_is_num(q) and float(q).is_integer()) or (isinstance(q, str) and re.fullmatch(r"[0-9]+", q))):
        return "bad_number", None
    for k in ("unit_price", "total_price"):
        x = p.get(k)
        if x is not None and not (_is_num(x) or (isinstance(x, str) and NUMERIC.match(x))):
            return "bad_number", None
    payload = {}
    for k in PAYLOAD:
        v = p.get(k)
        if k == "quantity" and v is not None:
            v = int(float(v)) if _is_num(v) else int(v)
        elif k in ("unit_price", "total_price") and v is not None:
            v = float(v)
        elif v is not None and not isinstance(v, str):
            v = json.dumps(v) if isinstance(v, (dict, list)) else str(v)
        payload[k] = v

    def text(v):
        return None if v is None else (v if isinstance(v, str) else str(v))

    row = (text(o.get("event_id")), text(o.get("source")), ts, text(o.get("entity_id")),
           ts.date() if ts else None, tuple(payload[k] for k in PAYLOAD))
    return None, row
