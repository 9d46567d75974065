"""Plan shape: built-in expressions only, pushed filters and pruned scans."""

import inspect

import pytest

from salescope.plans import catalog, dashboard, ingest, sales

LAZY_MODULES = [dashboard, catalog, sales]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _jobs():
    for module in LAZY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn
    yield "ingest.payload_checks", ingest.payload_checks
    yield "ingest.ingest_health", ingest.ingest_health


JOBS = dict(_jobs())


def _plan(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(spark, JOBS[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_dashboard_reads_only_needed_columns(spark, sf0001):
    plan = _plan(spark, dashboard.live_dashboard_refresh(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("entity_id" not in s and "genre" not in s and "source" not in s for s in schemas)
    assert "GreaterThanOrEqual(event_ts" in plan


def test_enrichment_does_not_shuffle_purchases(spark, sf0001):
    plan = _plan(spark, sales.enrich_purchases(spark, sf0001))
    assert "BroadcastHashJoin LeftOuter" in plan
