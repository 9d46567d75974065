"""Exact percentiles against NumPy, with many ranges, ties, nulls and uneven groups."""

import numpy as np
import pytest

from salescope.operators.percentiles import exact_percentiles

SHARES = [0.0, 0.01, 0.5, 0.95, 1.0]


@pytest.fixture
def many_ranges(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_groups_equal_numpy(spark, many_ranges):
    rng = np.random.default_rng(4)
    groups = {
        "wide": rng.lognormal(3, 4, 3001), "tied": rng.integers(0, 3, 2000).astype(float),
        "one": np.array([-7.5]), "two": np.array([1.0, 2.0]), None: rng.normal(size=50),
    }
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("two", None), ("nothing", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r.g: r.points for r in exact_percentiles(df, "x", SHARES, "g").collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g] == pytest.approx(np.quantile(values, SHARES), rel=1e-12, abs=1e-12), g


def test_weights_stand_for_repeated_rows(spark, many_ranges):
    rows = [(float(x % 37), x % 5) for x in range(400)]
    df = spark.createDataFrame(rows, "x double, n long")
    repeated = np.repeat([x for x, _ in rows], [n for _, n in rows])
    assert exact_percentiles(df, "x", SHARES, weight="n").first().points == pytest.approx(np.quantile(repeated, SHARES))
    assert exact_percentiles(df.where("n > 9"), "x", SHARES, weight="n").count() == 0
