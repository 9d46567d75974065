"""Enrichment-based jobs against a pandas brute force over the same tables."""

import datetime as dt
import math

import pandas as pd
import pytest

from salescope.plans import sales
from tests.listref import parse_list_reference
from tests.oracle import normalize


def _labels(tables_dir):
    cat = pd.read_parquet(f"{tables_dir}/game_catalog.parquet")
    out = {}
    for appid, grp in cat.groupby("appid"):
        entry = {"catalog_name": min(grp["name"].dropna()) if grp["name"].notna().any() else None}
        for c in ("genres", "categories", "publishers"):
            items = set()
            for t in grp[c]:
                items.update(i for i in parse_list_reference(t) if i is not None)
            entry[c] = sorted(items, key=lambda s: s.encode("utf-8"))
        out[str(appid)] = entry
    return out


def _purchases(tables_dir):
    ev = pd.read_parquet(f"{tables_dir}/purchase_events.parquet")
    rows = []
    for r in ev.itertuples():
        p = r.payload if isinstance(r.payload, dict) else {}
        ts = None if pd.isna(r.event_ts) else r.event_ts.tz_convert("UTC").tz_localize(None).to_pydatetime()
        rows.append({"event_id": r.event_id, "event_ts": ts, "game_id": p.get("game_id"),
                     "quantity": p.get("quantity"), "total_price": p.get("total_price"), "unit_price": p.get("unit_price")})
    return rows


def _nsum(values):
    vals = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    return sum(vals) if vals else None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def world(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, _labels(tables_dir), _purchases(tables_dir)


def test_enrich_purchases(spark, world):
    tables_dir, labels, purchases = world
    got = sales.enrich_purchases(spark, tables_dir).select("event_id", "game_id", "matched", "catalog_name", "genres", "categories", "publishers").collect()
    want = []
    for p in purchases:
        lab = labels.get(p["game_id"]) if p["game_id"] is not None else None
        if lab:
            want.append((p["event_id"], p["game_id"], True, lab["catalog_name"], lab["genres"], lab["categories"], lab["publishers"]))
        else:
            want.append((p["event_id"], p["game_id"], False, None, None, None, None))
    assert normalize(got) == normalize(want)


def _exploded(labels, purchases, label, keep_empty):
    for p in purchases:
        lab = labels.get(p["game_id"]) if p["game_id"] is not None else None
        items = lab[label] if lab else []
        if items:
            for i in items:
                yield i, p
        elif keep_empty:
            yield None, p


def test_genre_traction(spark, world):
    tables_dir, labels, purchases = world
    groups = {}
    for g, p in _exploded(labels, purchases, "genres", True):
        if p["event_ts"] is None:
            continue
        groups.setdefault((p["event_ts"].date(), g), []).append(p)
    want = [(d, g, len(ps), _nsum(x["quantity"] for x in ps), _nsum(x["total_price"] for x in ps)) for (d, g), ps in groups.items()]
    assert normalize(sales.genre_traction(spark, tables_dir).collect()) == normalize(want)


def test_category_traction_weekly(spark, world):
    tables_dir, labels, purchases = world
    groups = {}
    for g, p in _exploded(labels, purchases, "categories", True):
        if p["event_ts"] is None:
            continue
        d = p["event_ts"].date()
        groups.setdefault((d - dt.timedelta(days=d.weekday()), g), []).append(p)
    want = [(w, g, len(ps), _nsum(x["quantity"] for x in ps), _nsum(x["total_price"] for x in ps)) for (w, g), ps in groups.items()]
    assert normalize(sales.category_traction_weekly(spark, tables_dir).collect()) == normalize(want)


def _growth(labels, purchases):
    dated = [p for p in purchases if p["event_ts"] is not None]
    def weeks_of(d):
        return d - dt.timedelta(days=d.weekday())

    lo = min(weeks_of(p["event_ts"].date()) for p in dated)
    hi = max(weeks_of(p["event_ts"].date()) for p in dated)
    weeks = []
    w = lo
    while w <= hi:
        weeks.append(w)
        w += dt.timedelta(days=7)
    per = {}
    for g, p in _exploded(labels, dated, "genres", False):
        per.setdefault(g, {}).setdefault(weeks_of(p["event_ts"].date()), []).append(p)
    rows = []
    for g, by_week in per.items():
        prev = None
        for i, w in enumerate(weeks):
            ps = by_week.get(w, [])
            rev = _nsum(x["total_price"] for x in ps) or 0.0
            growth = rev / prev - 1 if prev not in (None, 0) else None
            rows.append((g, w, len(ps), rev, prev, growth))
            prev = rev
    return rows


def test_genre_growth_and_trend(spark, world):
    tables_dir, labels, purchases = world
    want = _growth(labels, purchases)
    assert normalize(sales.genre_growth(spark, tables_dir).collect()) == normalize(want)
    ranked = []
    by_week = {}
    for g, w, _, _, _, growth in want:
        if growth is not None:
            by_week.setdefault(w, []).append((g, growth))
    for w, items in by_week.items():
        for g, gr in items:
            rank = 1 + sum(1 for _, other in items if other > gr)
            if rank <= 10:
                ranked.append((w, g, gr, rank))
    assert normalize(sales.trend_ranking(spark, tables_dir).collect()) == normalize(ranked)


def test_weighted_price_by_genre(spark, world):
    tables_dir, labels, purchases = world
    groups = {}
    for g, p in _exploded(labels, purchases, "genres", True):
        groups.setdefault(g, []).append(p)
    want = []
    for g, ps in groups.items():
        both = [x for x in ps if x["unit_price"] is not None and x["quantity"] is not None]
        qty = sum(x["quantity"] for x in both)
        avg = sum(x["unit_price"] * x["quantity"] for x in both) / qty if both and qty != 0 else None
        want.append((g, len(ps), _nsum(x["quantity"] for x in ps), _nsum(x["total_price"] for x in ps), avg))
    assert normalize(sales.weighted_price_by_genre(spark, tables_dir).collect()) == normalize(want)


def test_genre_target_encoding(spark, world):
    tables_dir, labels, purchases = world
    lo, hi = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 16)
    target = {}
    for p in purchases:
        if p["event_ts"] is not None and lo <= p["event_ts"] < hi and p["quantity"] is not None:
            target[p["game_id"]] = target.get(p["game_id"], 0) + p["quantity"]
    games = {gid: float(target.get(gid, 0)) for gid in labels}
    gm = sum(games.values()) / len(games)
    per = {}
    for gid, lab in labels.items():
        for g in lab["genres"]:
            per.setdefault(g, []).append(games[gid])
    want = [(g, len(ts), sum(ts) / len(ts), (sum(ts) + 10 * gm) / (len(ts) + 10)) for g, ts in per.items()]
    assert normalize(sales.genre_target_encoding(spark, tables_dir).collect()) == normalize(want)


def test_genre_traction_hourly(spark, world):
    tables_dir, labels, purchases = world
    groups = {}
    for g, p in _exploded(labels, purchases, "genres", True):
        if p["event_ts"] is None:
            continue
        groups.setdefault((p["event_ts"].replace(minute=0, second=0, microsecond=0), g), []).append(p)
    want = [(h, g, len(ps), _nsum(x["quantity"] for x in ps), _nsum(x["total_price"] for x in ps)) for (h, g), ps in groups.items()]
    assert normalize(sales.genre_traction_hourly(spark, tables_dir).collect()) == normalize(want)
