import pytest

from salescope.plans import catalog, sales
from tests.oracle import assert_matches

SQL_CASES = [
    (sales.rolling_demand, sales.ROLLING_DEMAND_SQL),
    (sales.discount_delta, sales.DISCOUNT_DELTA_SQL),
    (sales.interest_spikes, sales.INTEREST_SPIKES_SQL),
    (sales.game_day_features, sales.GAME_DAY_FEATURES_SQL),
    (sales.discount_uplift, sales.DISCOUNT_UPLIFT_SQL),
    (sales.promotion_before_after, sales.PROMOTION_BEFORE_AFTER_SQL),
    (sales.purchase_signal_context, sales.PURCHASE_SIGNAL_CONTEXT_SQL),
    (sales.buyer_retention, sales.BUYER_RETENTION_SQL),
    (sales.buyer_spend_ranking, sales.BUYER_SPEND_RANKING_SQL),
    (catalog.catalog_history_diff, catalog.CATALOG_HISTORY_DIFF_SQL),
    (catalog.catalog_price_periods, catalog.CATALOG_PRICE_PERIODS_SQL),
    (sales.next_game_bought, sales.NEXT_GAME_BOUGHT_SQL),
    (sales.conversion_proxy, sales.CONVERSION_PROXY_SQL),
    (sales.popularity_bucket_demand, sales.POPULARITY_BUCKET_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sales_jobs_match_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), tables_dir, sql)
