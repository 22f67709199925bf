"""Dashboard panels agree with their equivalent SQL on the test tables."""

from __future__ import annotations

import pytest

from basketflow.plans import dashboard
from tests.conftest import data_dir, duck, frames_equal, spark_rows

CASES = [
    ("conversion_rate", dashboard.CONVERSION_RATE_SQL),
    ("brand_share", dashboard.BRAND_SHARE_SQL),
    ("monthly_revenue", dashboard.MONTHLY_REVENUE_SQL),
    ("latest_month_revenue", dashboard.LATEST_MONTH_REVENUE_SQL),
    ("price_tiers", dashboard.PRICE_TIERS_SQL),
    ("price_tiers_selected", dashboard.PRICE_TIERS_SELECTED_SQL),
    ("category_leaderboard", dashboard.CATEGORY_LEADERBOARD_SQL),
    ("weekday_activity", dashboard.WEEKDAY_ACTIVITY_SQL),
    ("hourly_price_stats", dashboard.HOURLY_PRICE_STATS_SQL),
    ("price_trend", dashboard.PRICE_TREND_SQL),
    ("distinct_categories", dashboard.DISTINCT_CATEGORIES_SQL),
    ("sales_per_minute", dashboard.SALES_PER_MINUTE_SQL),
    ("user_cart_counts", dashboard.USER_CART_COUNTS_SQL),
    ("recent_purchases", dashboard.RECENT_PURCHASES_SQL),
    ("activity_counters", dashboard.ACTIVITY_COUNTERS_SQL),
    ("event_filter", dashboard.EVENT_FILTER_SQL),
    ("training_extract", dashboard.TRAINING_EXTRACT_SQL),
    ("category_funnel", dashboard.CATEGORY_FUNNEL_SQL),
    ("cohort_retention", dashboard.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    path = data_dir(folder)
    got = spark_rows(getattr(dashboard, name)(spark, path))
    want = duck(path).execute(sql).fetchdf()
    frames_equal(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("customer_features_build", dashboard.CUSTOMER_FEATURES_BUILD_SQL),
    ("sales_by_category_build", dashboard.SALES_BY_CATEGORY_BUILD_SQL),
])
def test_tables_match_sql_and_rerun_replaces(spark, folder, name, sql):
    path = data_dir(folder)
    getattr(dashboard, name)(spark, path).count()
    got = spark_rows(getattr(dashboard, name)(spark, path))
    want = duck(path).execute(sql).fetchdf()
    frames_equal(got, want)


def test_last_not_null(spark):
    from basketflow.operators.reports import last_not_null

    df = spark.createDataFrame([(1, 5.0, "a"), (2, None, "b"), (3, None, None)], "t int, x double, y string")
    r = last_not_null(df, "t", ["x", "y"]).first()
    assert (r.x, r.y) == (5.0, "b")


def test_event_filter_prunes_fact_dates(spark):
    import datetime as dt

    from basketflow.operators.reports import event_filter
    from basketflow.plans.backfill import export_to_fact_table

    fact = export_to_fact_table(spark, data_dir("sf0.001"))
    got = event_filter(fact, start=dt.datetime(2023, 10, 15, tzinfo=dt.timezone.utc),
                       end=dt.datetime(2023, 11, 15, tzinfo=dt.timezone.utc))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    want = spark_rows(dashboard.event_filter(spark, data_dir("sf0.001")))
    assert len(spark_rows(got.filter("category_level1 in ('electronics', 'appliances')"))) == len(want)
