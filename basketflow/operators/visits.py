"""Customers' visits: runs of events without a long pause."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import is_event, money_parts, money_total

PAUSE = dt.timedelta(minutes=30)


def visits(events: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """One row per visit: a user's events, split wherever they paused for longer than ``pause``.

    Returns ``user_id, visit_start, visit_end, events, products, purchases, revenue``, the
    last being what its purchases cost. Events at
    equal times belong together; events without a time belong to no visit.

    Rows are first counted per user, time and product. Pauses are then sought within each day of a
    user, so that no task holds all events of a busy one, and visits that run past midnight are
    joined over the user's days, of which there are few.
    """
    bought, (exact, rest) = is_event("event_type", "purchase"), money_parts("price")
    moments = (
        events.filter("event_time IS NOT NULL")
        .select("user_id", "event_time", "product_id", bought.alias("_bought"), F.when(bought, exact).alias("_exact"), F.when(bought, rest).alias("_rest"))
        .groupBy("user_id", "event_time", "product_id")
        .agg(
            F.count(F.lit(1)).alias("_events"), F.count_if("_bought").alias("_purchases"),
            F.sum("_exact").alias("_exact"), F.sum("_rest").alias("_rest"),
        )
        .withColumn("_day", F.to_date("event_time"))
    )
    paused = lambda time, before: time - before > F.lit(pause)
    in_day = Window.partitionBy("user_id", "_day").orderBy("event_time")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (
        moments.withColumn("_before", F.lag("event_time").over(in_day))
        .withColumn("_start", F.when(paused(F.col("event_time"), F.col("_before")), F.col("event_time")))
        .withColumn("_start", F.max("_start").over(so_far))
    )
    by_day = Window.partitionBy("user_id").orderBy("_day")
    days = (
        starts.groupBy("user_id", "_day")
        .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.max("_start").alias("_start"))
        .withColumn("_before", F.lag("_last").over(by_day))
        .withColumn("_opens", F.when(F.col("_before").isNull() | paused(F.col("_first"), F.col("_before")), F.col("_first")))
        .withColumn("_newest", F.coalesce("_start", "_opens"))
        .select(
            F.col("user_id").alias("_user"), F.col("_day").alias("_date"),
            F.coalesce("_opens", F.last("_newest", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))).alias("_open"),
        )
    )
    return (
        starts.join(days, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("_day") == F.col("_date")))
        .groupBy("user_id", F.coalesce("_start", "_open").alias("visit_start"))
        .agg(
            F.max("event_time").alias("visit_end"), F.sum("_events").alias("events"),
            F.count_distinct("product_id").alias("products"), F.sum("_purchases").alias("purchases"),
            F.coalesce(money_total("_exact", "_rest"), F.lit(0.0)).alias("revenue"),
        )
    )
