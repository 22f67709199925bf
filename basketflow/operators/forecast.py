"""How much the shop will sell in the coming days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions import category_level
from basketflow.operators.reports import purchases


def _weekday_factors(per_day: dict[dt.date, int], first: dt.date, days: int) -> list[float]:
    """How the sales of each weekday, Monday first, compare with those of an average day."""
    sold: list[list[int]] = [[] for _ in range(7)]
    for i in range(days):
        day = first + dt.timedelta(days=i)
        sold[day.weekday()].append(per_day.get(day, 0))
    mean = sum(per_day.values()) / max(days, 1)
    return [sum(n) / len(n) / mean if n and mean else 1.0 for n in sold]


def demand_forecast(events: DataFrame, start: dt.date, days: int = 7, history_days: int = 28) -> DataFrame:
    """Expected purchases per top-level category and day, for ``days`` days from ``start``.

    The forecast is the category's mean sales per day over the last ``history_days`` days, times
    how the weekday compares with an average day in the whole shop: single categories sell too
    little on one weekday to tell. Only events before ``start`` count. A category that sold nothing
    lately is expected to sell nothing. ``actual`` is what was sold, 0 where nothing was (yet).
    """
    day = F.to_date("event_time")
    sold = purchases(events).groupBy(category_level("category_code", 1).alias("category"), day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    past = sold.filter(F.col("day") < F.lit(start))
    recent = F.col("day") >= F.lit(start - dt.timedelta(days=history_days))
    per_day = {r["day"]: r["n"] for r in past.filter(recent).groupBy("day").agg(F.sum("n").alias("n")).collect()}
    first = min(per_day, default=start)
    known = (start - first).days
    factors = _weekday_factors(per_day, first, known)
    coming = [start + dt.timedelta(days=i) for i in range(days)]
    each_day = F.inline(F.array(*(F.struct(F.lit(d).alias("day"), F.lit(factors[d.weekday()]).alias("_factor")) for d in coming)))
    expected = past.groupBy("category").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / F.lit(max(known, 1))).alias("_mean")
    ).select("category", "_mean", each_day)
    actual = sold.filter(F.col("day").between(F.lit(start), F.lit(coming[-1]))).select(
        F.col("category").alias("_category"), F.col("day").alias("_day"), "n"
    )
    return expected.join(actual, F.col("category").eqNullSafe(F.col("_category")) & (F.col("day") == F.col("_day")), "left").select(
        "category", "day", (F.col("_mean") * F.col("_factor")).alias("forecast"), F.coalesce("n", F.lit(0)).alias("actual")
    )
