"""The sales forecast: accuracy against last week's sales, and what it may learn from."""

import datetime as dt

from pyspark.sql import functions as F

from basketflow.operators.forecast import demand_forecast
from basketflow.plans import dashboard
from tests.conftest import data_dir, duck

START = dt.date(2023, 11, 24)


def test_forecast_beats_the_sales_of_a_week_ago(spark):
    path = data_dir("sf0.1")
    got = {(r["category"], r["day"]): (r["forecast"], r["actual"]) for r in dashboard.demand_forecast(spark, path).collect()}
    sold = {(c, d): n for c, d, n in duck(path).execute(
        "SELECT split_part(category_code, '.', 1), timezone('UTC', event_time)::DATE, COUNT(*) FROM shop_events WHERE event_type = 'purchase' GROUP BY ALL"
    ).fetchall()}
    week = [START + dt.timedelta(days=i) for i in range(7)]
    assert set(got) == {(c, d) for c in {c for c, d in sold if d < START} for d in week}
    assert all(f >= 0 and n == sold.get(k, 0) for k, (f, n) in got.items())
    error = sum(abs(f - n) for f, n in got.values())
    naive = sum(abs(sold.get((c, d - dt.timedelta(days=7)), 0) - n) for (c, d), (_, n) in got.items())
    assert error < naive


def test_later_events_never_change_the_forecast(spark):
    """Made-up sales: two a day of one category, one without a category long ago, and more later."""
    rows = [(d, "a.b") for d in range(1, 22) for _ in range(2)] + [(60, None), (-2, "a"), (-3, "new")]
    events = spark.createDataFrame(rows, "ago int, category_code string").select(
        F.lit("purchase").alias("event_type"), "category_code", F.date_sub(F.lit(START), "ago").cast("timestamp").alias("event_time"),
    )
    rows = demand_forecast(events, START).collect()
    assert {(r["category"], r["forecast"]) for r in rows} == {("a", 2.0), (None, 0.0)} and len(rows) == 14
    assert sum(r["actual"] for r in rows) == 1
    before = demand_forecast(events.filter(F.col("event_time") < F.lit(START)), START).collect()
    assert sorted(r["forecast"] for r in before) == sorted(r["forecast"] for r in rows)
    assert demand_forecast(events.limit(0), START).collect() == []
