"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["game_catalog", "catalog_signals", "purchase_events", "purchase_messages", "promotions", "spike_labels", "catalog_history"]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def normalize(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_close(got_rows, want_rows, rel=1e-9):
    """Order-insensitive comparison with relative tolerance on floats."""
    got = normalize(got_rows, 6)
    want = normalize(want_rows, 6)
    exact_got = [tuple(_norm(v, 17) for v in r) for r in got_rows]
    exact_want = [tuple(_norm(v, 17) for v in r) for r in want_rows]
    assert len(got) == len(want), (len(got), len(want))
    order_g = sorted(range(len(got_rows)), key=lambda i: _key(tuple(_norm(v, 6) for v in got_rows[i])))
    order_w = sorted(range(len(want_rows)), key=lambda i: _key(tuple(_norm(v, 6) for v in want_rows[i])))
    for i, j in zip(order_g, order_w):
        assert _close(exact_got[i], exact_want[j], rel), (exact_got[i], exact_want[j])


def assert_matches(sdf, tables_dir: str, sql: str, digits: int = 9):
    cols, expected = duck_rows(tables_dir, sql)
    assert list(sdf.columns) == cols, (sdf.columns, cols)
    assert_rows_close(sdf.collect(), expected)
