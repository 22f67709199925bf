"""Physical plans: filters reach the scan, only needed columns are read, no Python runs."""

from __future__ import annotations

import pytest

from basketflow.plans import backfill, dashboard, features, messages, training
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    dashboard.conversion_rate, dashboard.brand_share, dashboard.category_leaderboard,
    dashboard.price_trend, dashboard.customer_features_build, dashboard.event_filter,
    dashboard.category_funnel, features.cart_features, features.session_activity_before,
    messages.message_enrich, messages.prediction_log_tail, backfill.backfill_union,
    backfill.event_json_encode, training.roc_auc, training.stratified_split,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(dashboard.event_filter(spark, data_dir("sf0.001")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(event_time), In(event_type, [cart,purchase])" in plan
    assert "GreaterThanOrEqual(event_time" in plan and "LessThanOrEqual(event_time" in plan


def test_only_needed_columns_are_read(spark):
    plan = _plan(dashboard.category_leaderboard(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event_type:string,category_code:string,price:double>" in plan
    plan = _plan(dashboard.conversion_rate(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event_type:string>" in plan
