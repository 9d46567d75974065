"""catalog_feature_table against a plain-Python computation over the same catalog."""

import datetime as dt
import math

import pandas as pd
import pytest

from salescope.plans import catalog
from tests.listref import parse_list_reference
from tests.oracle import assert_rows_close

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _release(text):
    if text is None:
        return None
    s = text.strip()
    try:
        if len(s) == 10 and s[4] == "-" and s[7] == "-":
            return dt.date.fromisoformat(s)
        mon, rest = s.split(" ", 1)
        day, year = rest.split(", ")
        if mon in MONTHS and 1 <= len(day) <= 2 and len(year) == 4 and day.isdigit() and year.isdigit():
            return dt.date(int(year), MONTHS.index(mon) + 1, int(day))
    except ValueError:
        return None
    return None


def _max(values):
    vals = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    if not vals:
        return None
    if isinstance(vals[0], str):
        return max(vals, key=lambda s: s.encode("utf-8"))
    return max(vals)


def _log1p(x):
    return math.log1p(x) if x is not None and x >= 0 else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_table_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{tables_dir}/game_catalog.parquet")
    records = [{k: (None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v) for k, v in r.items()} for r in raw.to_dict("records")]
    counts = {}
    for r in records:
        for item in parse_list_reference(r["genres"]):
            if item is not None:
                counts[item] = counts.get(item, 0) + 1
    vocab = [k for k, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]]
    by_appid = {}
    for r in records:
        by_appid.setdefault(r["appid"], []).append(r)
    want = []
    for appid, rows in by_appid.items():
        g = {c: _max([r[c] for r in rows]) for c in raw.columns}
        price, disc = g["price"], g["discount"]
        rel = _release(g["release_date"])
        total = g["num_reviews_total"] if g["num_reviews_total"] != -1 else None
        recent = g["num_reviews_recent"] if g["num_reviews_recent"] != -1 else None
        pos, neg, play = g["positive"], g["negative"], g["median_playtime_forever"]
        bucket = None
        if disc is not None:
            bucket = "0" if disc == 0 else "1-25" if 1 <= disc <= 25 else "26-50" if 26 <= disc <= 50 else "51-75" if 51 <= disc <= 75 else "76-100" if 76 <= disc <= 100 else None
        items = parse_list_reference(g["genres"])
        flags = [v in items for v in vocab] + [any(i is not None and i not in vocab for i in items)]
        want.append((
            appid, None if price is None else price == 0, None if disc is None else disc > 0,
            None if g["user_score"] is None else g["user_score"] > 0,
            None if g["metacritic_score"] is None else g["metacritic_score"] > 0, bucket,
            rel.year if rel else None, (dt.date(2025, 3, 31) - rel).days if rel else None,
            _log1p(price), _log1p(g["peak_ccu"]), _log1p(total),
            pos / (pos + neg) if pos is not None and neg is not None and pos + neg != 0 else None,
            recent / total if recent is not None and total not in (None, 0) else None,
            price / (play / 60) if price is not None and play is not None and price > 0 and play > 0 else None,
            tuple(flags),
        ))
    assert_rows_close(catalog.catalog_feature_table(spark, tables_dir).collect(), want, 1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_release_rule_count(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{tables_dir}/game_catalog.parquet")
    want = sum(1 for t in raw["release_date"] if _release(None if t is None else str(t)) is None)
    got = {r.rule: r.failed for r in catalog.catalog_quality_checks(spark, tables_dir).collect()}
    assert got["release_date_unparsed"] == want
