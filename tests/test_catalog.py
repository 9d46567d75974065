import math

import pytest

from salescope.functions.lists import parse_list
from salescope.operators import catalog as cat
from salescope.operators import profile
from salescope.plans import catalog
from tests.listref import parse_list_reference
from tests.oracle import assert_matches

SQL_CASES = [
    (catalog.clean_sentinels, catalog.CLEAN_SENTINELS_SQL),
    (catalog.release_features, catalog.RELEASE_FEATURES_SQL),
    (catalog.catalog_flags, catalog.CATALOG_FLAGS_SQL),
    (catalog.log_features, catalog.LOG_FEATURES_SQL),
    (catalog.ratio_features, catalog.RATIO_FEATURES_SQL),
    (catalog.winsorize_price, catalog.WINSORIZE_PRICE_SQL),
    (catalog.popularity_buckets, catalog.POPULARITY_BUCKETS_SQL),
    (catalog.catalog_normalize, catalog.CATALOG_NORMALIZE_SQL),
    (catalog.catalog_histograms, catalog.CATALOG_HISTOGRAMS_SQL),
    (catalog.catalog_correlations, catalog.CATALOG_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_jobs_match_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), tables_dir, sql)


# Made-up list-like texts covering every parsing rule.
ODD_LISTS = [
    None, "", "   ", "[]", "[ ]", "['Action', 'Indie']", '["Action", "Indie"]', "[Action, Indie]",
    "('Action', 'Indie')", "'Action', 'Indie'", "['Simulation', 'Indie',]", "['Casual', None]",
    '["A", null]', "['RPG', 'RPG']", "[' padded ', 'lower']", "Action", "Action, Indie",
    "'Action'", "('Solo',)", "()", "[1, 2]", "['It\\'s', \"Dev \\\"Q\\\"\"]", "['\\x41ction']",
    "  ['Trim me']  ", "['unterminated", "[\"mixed', 'quotes\"]", "['a,b', 'c']",
]


def test_parse_list_matches_reference_on_made_up_texts(spark):
    df = spark.createDataFrame([(s,) for s in ODD_LISTS], "t string")
    got = [r.p for r in df.select(parse_list("t").alias("p")).collect()]
    for text, parsed in zip(ODD_LISTS, got):
        assert parsed == parse_list_reference(text), text


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_list_columns_match_reference(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{tables_dir}/game_catalog.parquet")
    cols = cat.LIST_COLUMNS
    got = catalog.parse_list_columns(spark, tables_dir).collect()
    texts = raw.select("appid", *cols).collect()
    mine = sorted(repr((r.appid, [r[c] for c in cols])) for r in got)
    want = sorted(repr((t.appid, [parse_list_reference(t[c]) for c in cols])) for t in texts)
    assert mine == want


def _reference_top(texts, n=20):
    counts = {}
    for t in texts:
        for item in parse_list_reference(t):
            if item is not None:
                counts[item] = counts.get(item, 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return [(label, cnt, i + 1) for i, (label, cnt) in enumerate(ranked[:n])]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_labels_match_reference(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{tables_dir}/game_catalog.parquet").select("genres", "categories").collect()
    got = catalog.top_catalog_labels(spark, tables_dir).collect()
    for column in ("genres", "categories"):
        mine = sorted([(r.label, r["count"], r["rank"]) for r in got if r.column == column], key=lambda x: x[2])
        assert mine == _reference_top([r[column] for r in raw])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_multi_hot_flags(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{tables_dir}/game_catalog.parquet").select("appid", "genres").collect()
    vocab = [label for label, _, _ in _reference_top([r.genres for r in raw])]
    got = catalog.genre_multi_hot(spark, tables_dir).collect()
    expected = sorted(
        (r.appid, tuple([v in parse_list_reference(r.genres) for v in vocab] + [any(i is not None and i not in vocab for i in parse_list_reference(r.genres))]))
        for r in raw
    )
    assert sorted((r.appid, tuple(r.genre_flags)) for r in got) == expected


def test_quality_checks_count_rules(spark, odd):
    raw = spark.read.parquet(f"{odd}/game_catalog.parquet").collect()
    got = {r.rule: (r.failed, r.total) for r in catalog.catalog_quality_checks(spark, odd).collect()}
    n = len(raw)
    appids = [r.appid for r in raw]

    def plain(t):
        if t is None:
            return False
        s = t.strip()
        parsed = parse_list_reference(t)
        return parsed == [s] and not (s.startswith("[") and s.endswith("]")) and not _is_literal(s)

    def _is_literal(s):
        import ast
        import json
        for loader in (ast.literal_eval, json.loads):
            try:
                if isinstance(loader(s), (list, tuple)):
                    return True
            except Exception:
                pass
        return False

    expected = {
        "appid_repeated": sum(1 for a in appids if appids.count(a) > 1),
        "price_out_of_range": sum(1 for r in raw if r.price is None or math.isnan(r.price) or r.price < 0 or r.price > 1000),
        "discount_out_of_range": sum(1 for r in raw if r.discount is None or r.discount < 0 or r.discount > 100),
        "genres_not_list": sum(1 for r in raw if plain(r.genres)),
        "categories_not_list": sum(1 for r in raw if plain(r.categories)),
        "genres_empty": sum(1 for r in raw if not [i for i in parse_list_reference(r.genres) if i is not None]),
        "categories_empty": sum(1 for r in raw if not [i for i in parse_list_reference(r.categories) if i is not None]),
        "peak_ccu_missing": sum(1 for r in raw if r.peak_ccu is None or r.peak_ccu == 0),
        "name_blank": sum(1 for r in raw if r.name is None or not r.name.strip()),
    }
    for rule, count in expected.items():
        assert got[rule] == (count, n), rule
    assert got["release_date_unparsed"][1] == n


def test_profile_matches_pandas(spark, odd):
    pdf = spark.read.parquet(f"{odd}/game_catalog.parquet").toPandas()
    prof = {r.column: r for r in profile.catalog_profile(spark.read.parquet(f"{odd}/game_catalog.parquet")).collect()}
    for column in pdf.columns:
        row = prof[column]
        assert row.missing == int(pdf[column].isna().sum())
        assert row.total == len(pdf)
        if row.dtype in ("int64", "float64"):
            s = pdf[column].dropna().astype(float)
            assert row["count"] == len(s)
            if len(s):
                assert math.isclose(row.mean, s.mean(), rel_tol=1e-9, abs_tol=1e-9)
                assert math.isclose(row.p25, s.quantile(0.25), rel_tol=1e-9, abs_tol=1e-9)
                assert math.isclose(row.p99, s.quantile(0.99), rel_tol=1e-9, abs_tol=1e-9)
            if len(s) > 1:
                assert math.isclose(row.std, s.std(ddof=1), rel_tol=1e-6, abs_tol=1e-9)


def test_approx_describe_rank_error(spark, sf001):
    df = spark.read.parquet(f"{sf001}/game_catalog.parquet")
    pdf = df.toPandas()
    for r in catalog.approx_numeric_describe(spark, sf001).collect():
        s = sorted(pdf[r.column].dropna().astype(float).tolist())
        n = len(s)
        for q, name in zip(profile.PERCENTILES, profile.PERCENTILE_NAMES):
            v = r[name]
            if n == 0:
                assert v is None
                continue
            ranks = [i for i, x in enumerate(s) if x == v]
            assert ranks, (r.column, name)
            target = q * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1e-9, (r.column, name)
