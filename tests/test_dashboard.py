import pytest

from salescope.plans import dashboard
from tests.oracle import assert_matches

CASES = [
    (dashboard.curated_purchases, dashboard.CURATED_PURCHASES_SQL),
    (dashboard.curated_stored_date, dashboard.CURATED_STORED_DATE_SQL),
    (dashboard.live_dashboard_refresh, dashboard.LIVE_DASHBOARD_SQL),
    (dashboard.last_hour_scorecards, dashboard.LAST_HOUR_SCORECARDS_SQL),
    (dashboard.filtered_breakdown, dashboard.FILTERED_BREAKDOWN_SQL),
    (dashboard.latest_events, dashboard.LATEST_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dashboard_jobs_match_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def test_live_views_are_published(spark, sf001):
    dashboard.live_dashboard_refresh(spark, sf001)
    names = {t.name for t in spark.catalog.listTables()}
    assert {"purchases_curated", "live_top_games", "live_platform_mix", "live_region_mix", "live_revenue_per_minute"} <= names
    top = spark.sql("SELECT * FROM live_top_games").collect()
    revenues = [r.revenue for r in top if r.revenue is not None]
    assert revenues == sorted(revenues, reverse=True)
