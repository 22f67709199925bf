"""Model features of cart events, shared by training and scoring.

Inputs are typed events with ``event_time``, ``event_type``, ``price``,
``category_code`` and ``user_session``; carts keep whatever identity columns they carry.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import category_level, clean_price, money_sum, weekday
from basketflow.operators.ordering import count_strictly_before, left_join_known
from basketflow.operators.reports import carts, purchases

DEFAULT_WEEKEND = (1, 7)


def purchase_sessions(events: DataFrame) -> DataFrame:
    """Distinct non-NULL sessions that contain a purchase."""
    return (
        purchases(events)
        .filter(F.col("user_session").isNotNull())
        .select("user_session")
        .distinct()
        .withColumn("_bought", F.lit(1))
    )


def with_labels(cart_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Adds ``label``: 1 when the cart's (non-NULL) session has any purchase, at any time.

    The distinct purchase sessions are the small side of the join, and adaptive execution
    splits a hot session on the cart side.
    """
    return (
        left_join_known(cart_rows, purchase_sessions(events), ["user_session"])
        .withColumn("label", F.coalesce(F.col("_bought"), F.lit(0)).cast("int"))
        .drop("_bought")
    )


def cart_labels(events: DataFrame) -> DataFrame:
    """Every cart with its session and a 0/1 purchase label."""
    return with_labels(carts(events), events).select(
        "source_file", "line_no", "user_session", "label"
    )


def session_activity_before(events: DataFrame) -> DataFrame:
    """Per event: events of its session with a strictly earlier time (0 without session)."""
    before = count_strictly_before(events, "user_session", "event_time", "activity_before")
    return (
        events.join(before, ["user_session", "event_time"], "left")
        .select(
            "source_file",
            "line_no",
            F.coalesce("activity_before", F.lit(0)).cast("bigint").alias("activity_before"),
        )
    )


def daily_category_counts(events: DataFrame) -> DataFrame:
    """Events per (full category code, UTC day), NULL codes left out."""
    return (
        events.filter(F.col("category_code").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("category_code", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("day_events"))
    )


def popularity_from_daily(daily: DataFrame) -> DataFrame:
    """Adds ``popularity``: a code's events on strictly earlier days.

    The input has one row per code and day, so each window partition is one code's
    calendar, whatever the event volume.
    """
    earlier_days = (
        Window.partitionBy("category_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = F.sum("day_events").over(earlier_days)
    return daily.withColumn("popularity", F.coalesce(earlier, F.lit(0)).cast("bigint"))


def category_daily_popularity(events: DataFrame) -> DataFrame:
    """Events per category code and day, with the code's events on earlier days."""
    return popularity_from_daily(daily_category_counts(events))


def category_means(cart_rows: DataFrame) -> DataFrame:
    """Mean usable cart price per full category code (one row per code)."""
    return (
        cart_rows.filter(F.col("category_code").isNotNull())
        .groupBy("category_code")
        .agg(
            (money_sum("price") / F.count(clean_price("price"))).alias(
                "category_mean"
            )
        )
    )


def with_price_ratio(cart_rows: DataFrame, means: DataFrame) -> DataFrame:
    """Adds ``category_mean`` and ``price_ratio`` (price over its code's mean).

    ``means`` has one row per category code, a table bounded by the catalogue; adaptive
    execution broadcasts it once its measured size is under the broadcast threshold.
    """
    ratio = F.try_divide(clean_price("price"), F.col("category_mean"))
    return left_join_known(cart_rows, means, ["category_code"]).withColumn(
        "price_ratio", F.when(F.col("category_mean") != 0, ratio)
    )


def price_vs_category_avg(events: DataFrame) -> DataFrame:
    """Each cart's category mean price and its price relative to it."""
    cart_rows = carts(events)
    return with_price_ratio(cart_rows, category_means(cart_rows)).select(
        "source_file", "line_no", "category_code", "category_mean", "price_ratio"
    )


def calendar_features(df: DataFrame, weekend_days: Iterable[int] = DEFAULT_WEEKEND) -> DataFrame:
    """Adds ``hour`` (UTC), ``event_weekday`` (1 = Sunday) and 0/1 ``is_weekend``."""
    wd = weekday("event_time")
    return df.withColumns(
        {
            "hour": F.hour("event_time").cast("int"),
            "event_weekday": wd.cast("int"),
            "is_weekend": F.when(
                F.col("event_time").isNotNull(), wd.isin(list(weekend_days)).cast("int")
            ),
        }
    )


def cart_calendar_features(events: DataFrame) -> DataFrame:
    """Hour, weekday and weekend flag of every cart."""
    return calendar_features(carts(events)).select(
        "source_file", "line_no", "hour", "event_weekday", "is_weekend"
    )


def session_timeline(events: DataFrame) -> DataFrame:
    """Per (session, time): events strictly before it in the session, and the session's
    purchase label - everything a cart needs from its session, in one table."""
    before = count_strictly_before(events, "user_session", "event_time", "user_activity_count")
    return before.join(purchase_sessions(events), "user_session", "left")


def cart_feature_rows(events: DataFrame) -> DataFrame:
    """Labelled carts with every input except ``price_ratio``, plus ``category_code``.

    ``price_ratio`` depends on which carts the category means come from (all carts, or
    only training carts), so it is added separately with ``with_price_ratio``.
    """
    cart_rows = carts(events)
    timeline = session_timeline(events)
    popularity = category_daily_popularity(events).select(
        "category_code", F.col("day").alias("_day"), "popularity"
    )
    joined = left_join_known(cart_rows.withColumn("_day", F.to_date("event_time")), timeline, ["user_session", "event_time"])
    joined = calendar_features(left_join_known(joined, popularity, ["category_code", "_day"]))
    return joined.select(
        "source_file",
        "line_no",
        "user_session",
        "event_time",
        F.when(F.col("user_session").isNotNull(), F.coalesce("_bought", F.lit(0)))
        .otherwise(0)
        .cast("int")
        .alias("label"),
        clean_price("price").alias("price"),
        "event_weekday",
        "hour",
        "is_weekend",
        F.coalesce("user_activity_count", F.lit(0)).cast("bigint").alias("user_activity_count"),
        F.coalesce("popularity", F.lit(0)).cast("bigint").alias("category_popularity"),
        category_level("category_code", 1).alias("category_level1"),
        category_level("category_code", 2).alias("category_level2"),
        "category_code",
    )


CART_FEATURE_COLUMNS = [
    "source_file", "line_no", "user_session", "event_time", "label", "price",
    "event_weekday", "hour", "is_weekend", "user_activity_count", "category_popularity",
    "price_ratio", "category_level1", "category_level2",
]


def cart_features(events: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """One labelled row per cart with every model input before encoding.

    ``means`` are the category means for ``price_ratio``; by default they come from all
    carts of ``events``.
    """
    rows = cart_feature_rows(events)
    means = category_means(carts(events)) if means is None else means
    return with_price_ratio(rows, means).select(*CART_FEATURE_COLUMNS)


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per top-level category and UTC day: carts, carts whose session never purchased,
    and their share. The purchase flag comes from the same session join as the model's
    label; the counts are a map-side combined aggregate."""
    labelled = with_labels(carts(events), events)
    return (
        labelled.filter(F.col("event_time").isNotNull())
        .groupBy(
            category_level("category_code", 1).alias("category"),
            F.to_date("event_time").alias("day"),
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("carts"),
            F.count_if(F.col("label") == 0).cast("bigint").alias("abandoned"),
        )
        .withColumn("abandonment_rate", F.round(F.col("abandoned") / F.col("carts"), 4))
    )


def scoring_inputs(carts: DataFrame, weekend_days: Iterable[int] = DEFAULT_WEEKEND) -> DataFrame:
    """All features of cart messages but ``price_ratio``, defined as in training.

    ``carts`` bring ``user_activity_count`` (earlier events of the session) and
    ``popularity`` (events of the category on earlier days); NULL counts as 0.
    """
    counted = carts.withColumns({
        "user_activity_count": F.coalesce("user_activity_count", F.lit(0)).cast("bigint"),
        "category_popularity": F.coalesce("popularity", F.lit(0)).cast("bigint"),
        "category_level1": category_level("category_code", 1),
        "category_level2": category_level("category_code", 2),
    }).drop("popularity")
    return calendar_features(counted, weekend_days)


def topic_cart_inputs(events: DataFrame) -> DataFrame:
    """``scoring_inputs`` of every cart among typed ``events``, counting all of them."""
    activity = count_strictly_before(events, "user_session", "event_time", "user_activity_count")
    popularity = popularity_from_daily(daily_category_counts(events)).select("category_code", F.col("day").alias("_day"), "popularity")
    counted = carts(events).withColumn("_day", F.to_date("event_time"))
    counted = left_join_known(counted, activity, ["user_session", "event_time"])
    return scoring_inputs(left_join_known(counted, popularity, ["category_code", "_day"]))


def online_features_over(events: DataFrame, means: DataFrame) -> DataFrame:
    """Scoring features of every cart among typed ``events``."""
    return with_price_ratio(topic_cart_inputs(events), means)
