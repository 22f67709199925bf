"""Cart features agree with their equivalent SQL, including on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketflow.operators.ordering import left_join_known
from basketflow.plans import features
from tests.conftest import data_dir, duck, frames_equal, spark_rows

CASES = [
    ("cart_labels", features.CART_LABELS_SQL),
    ("session_activity_before", features.SESSION_ACTIVITY_BEFORE_SQL),
    ("category_daily_popularity", features.CATEGORY_DAILY_POPULARITY_SQL),
    ("price_vs_category_avg", features.PRICE_VS_CATEGORY_AVG_SQL),
    ("cart_calendar_features", features.CART_CALENDAR_FEATURES_SQL),
    ("cart_features", features.CART_FEATURES_SQL),
    ("cart_abandonment", features.CART_ABANDONMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    path = data_dir(folder)
    got = spark_rows(getattr(features, name)(spark, path))
    want = duck(path).execute(sql).fetchdf()
    frames_equal(got, want)


def test_later_rows_never_change_earlier_activity(spark):
    """Adding events after a cutoff leaves every earlier row's count unchanged."""
    from pyspark.sql import functions as F

    from basketflow.operators.features import session_activity_before
    from basketflow.sources.tables import shop_events

    events = shop_events(spark, data_dir("odd"))
    cutoff = F.lit("2023-11-01 00:00:00").cast("timestamp")
    early = events.filter(F.col("event_time") < cutoff)
    full = session_activity_before(events).withColumnRenamed("activity_before", "full")
    part = session_activity_before(early).withColumnRenamed("activity_before", "part")
    diff = part.join(full, ["source_file", "line_no"]).filter("part <> full")
    assert diff.count() == 0


def test_rows_without_a_key_do_not_gather_in_one_task(spark):
    """NULL keys match nothing and are dealt out; other rows join as usual."""
    left = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.col("id")).alias("k"), F.col("id").alias("v"))
    right = spark.range(0, 3000, 6).select(F.col("id").alias("k"), F.lit("x").alias("found"))
    joined = left_join_known(left, right.hint("merge"), ["k"])
    plain = left.join(right, ["k"], "left")
    assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = left_join_known(left, right.hint("merge"), ["k"]).groupBy(F.spark_partition_id()).agg(F.count_if(F.col("k").isNull()).alias("nulls")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r.nulls for r in rows) == 2000 and max(r.nulls for r in rows) < 1000
