from salescope.operators import live
from salescope.operators.curated import curated_purchases
from salescope.sources import landing
from salescope.streaming import ingest
from tests.oracle import assert_rows_close


def _formatted_plan(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_dashboard_over_landing_prunes_days(spark, sf001, tmp_path):
    land, quarantine = str(tmp_path / "landing"), str(tmp_path / "quarantine")
    messages = spark.read.parquet(f"{sf001}/purchase_messages.parquet")
    landing.create_landing_table(spark, land)
    ingest.process_batch(messages, 0, land, quarantine)
    table = landing.read_landing(spark, land)
    as_of = "2025-03-31 22:00:00"
    pruned = live.dashboard_from_landing(table, as_of)
    plan = _formatted_plan(spark, pruned)
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "event_date" in partition_filters[0] and "2025-03-31" in partition_filters[0]
    assert "GreaterThanOrEqual(event_ts" in plan
    full = live.dashboard_views(curated_purchases(table), as_of)
    assert_rows_close(pruned.collect(), full.collect())
