from pyspark.sql import functions as F

from salescope.operators import enrich
from salescope.operators.curated import curated_purchases
from tests.oracle import assert_rows_close


def _plan(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_enrichment_without_broadcast_matches(spark, odd):
    events = spark.read.parquet(f"{odd}/purchase_events.parquet")
    catalog = spark.read.parquet(f"{odd}/game_catalog.parquet")
    # A hot game: the first purchase repeated until it holds a third of all rows.
    n = events.count()
    hot = events.limit(1).select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_copy")).drop("_copy")
    skewed = curated_purchases(events.unionByName(hot))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich.enrich_purchases(skewed, catalog)
        assert "SortMergeJoin" in _plan(spark, shuffled) or "ShuffledHashJoin" in _plan(spark, shuffled)
        got = shuffled.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    want = enrich.enrich_purchases(skewed, catalog).collect()
    assert len(got) == n + n // 2
    assert_rows_close(got, want)
