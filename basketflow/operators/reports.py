"""Dashboard and analytics aggregations over typed events.

Inputs are event DataFrames with at least ``event_time``, ``event_type``, ``price`` and
``category_code`` (the fact table, the export, or enriched messages). Every aggregation
is a hash aggregate with a map-side partial step, so a hot key (a crawler session, a
popular category) is combined before the shuffle. Money is summed as an exact two-place
decimal so totals do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import (
    category_level,
    clean_price,
    is_event,
    money_parts,
    money_sum,
    money_total,
    price_tier,
    weekday,
)


def purchases(events: DataFrame) -> DataFrame:
    """Events whose type is exactly 'purchase'."""
    return events.filter(F.col("event_type") == "purchase")


def carts(events: DataFrame) -> DataFrame:
    """Events whose type is exactly 'cart'."""
    return events.filter(F.col("event_type") == "cart")


def _level1() -> Column:
    return category_level("category_code", 1)


def _money_sum(c: str = "price") -> Column:
    return money_sum(c)


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited top-k result 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def conversion_rate(events: DataFrame) -> DataFrame:
    """Total events, purchases, and purchases as a percentage of all events (2 places)."""
    agg = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_event("event_type", "purchase")).alias("purchases"),
    )
    # Hundredths of a percent in whole numbers, rounded half up once.
    hundredths = F.expr("(20000 * purchases + total_events) div nullif(2 * total_events, 0)")
    return agg.select(
        F.col("total_events").cast("bigint"),
        F.col("purchases").cast("bigint"),
        (hundredths.cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("conversion_pct"),
    )


def brand_share(events: DataFrame, k: int = 8) -> DataFrame:
    """Top ``k`` brands by number of purchases; ties by brand text."""
    order = [F.col("purchases").desc(), F.col("brand").asc()]
    top = (
        purchases(events)
        .filter(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("purchases"))
        .orderBy(*order)
        .limit(k)
    )
    return _ranked(top, order).select(
        F.col("rank").cast("int"), "brand", F.col("purchases").cast("bigint")
    )


def monthly_revenue(events: DataFrame) -> DataFrame:
    """Purchase revenue per UTC calendar month, ascending."""
    return (
        purchases(events)
        .groupBy(F.date_trunc("month", "event_time").alias("month"))
        .agg(_money_sum().alias("revenue"))
        .orderBy("month")
    )


def last_not_null(df: DataFrame, order_by: str, cols: list[str]) -> DataFrame:
    """One row: for each column, its value on the last row (by ``order_by``) where it is
    not NULL. A single aggregate pass, no sort."""
    return df.agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c) for c in cols]
    )


def latest_month_revenue(events: DataFrame) -> DataFrame:
    """Revenue of the latest month whose revenue is not NULL."""
    monthly = monthly_revenue(events).filter(F.col("revenue").isNotNull())
    latest = F.max_by(F.struct("month", "revenue"), "month")
    return monthly.agg(latest.alias("_l")).filter(F.col("_l").isNotNull()).select("_l.month", "_l.revenue")


def price_tiers(events: DataFrame, categories: Iterable[str] | None = None) -> DataFrame:
    """Purchases per price tier among purchases with a named top-level category."""
    p = purchases(events).withColumn("_l1", _level1()).filter(F.col("_l1").isNotNull())
    if categories is not None:
        p = p.filter(F.col("_l1").isin(list(categories)))
    return (
        p.groupBy(price_tier("price").alias("tier"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("purchases"))
        .orderBy("tier")
    )


def category_leaderboard(events: DataFrame, k: int = 7) -> DataFrame:
    """Top ``k`` top-level categories by purchase revenue; NULL revenue ranks last."""
    order = [F.col("revenue").desc_nulls_last(), F.col("category").asc()]
    top = (
        purchases(events)
        .withColumn("category", _level1())
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(_money_sum().alias("revenue"))
        .orderBy(*order)
        .limit(k)
    )
    return _ranked(top, order).select(F.col("rank").cast("int"), "category", "revenue")


def weekday_activity(events: DataFrame) -> DataFrame:
    """Events of every type per weekday, 0 = Sunday, with the English day name."""
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(
            (weekday("event_time") - 1).cast("int").alias("day_index"),
            F.date_format("event_time", "EEEE").alias("day_name"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
        .orderBy("day_index")
    )


def hourly_price_stats(events: DataFrame) -> DataFrame:
    """Mean and highest purchase price per UTC hour that has a purchase."""
    return (
        purchases(events)
        .filter(F.col("event_time").isNotNull())
        .groupBy(F.date_trunc("hour", "event_time").alias("hour"))
        .agg(
            (_money_sum() / F.count(clean_price("price"))).alias("avg_price"),
            F.max(clean_price("price")).alias("max_price"),
        )
        .orderBy("hour")
    )


def price_trend(hourly: DataFrame, preceding: int = 2) -> DataFrame:
    """Mean of hourly means and max of hourly maxima over this and ``preceding`` rows.

    The window has no partition key, so it runs in one task; its input is one row per
    hour with a purchase, which grows with the covered time span (about 8,800 rows a
    year), not with the number of events.
    """
    frame = Window.orderBy("hour").rowsBetween(-preceding, 0)
    return hourly.select(
        "hour",
        F.avg("avg_price").over(frame).alias("avg_price_3"),
        F.max("max_price").over(frame).alias("max_price_3"),
    ).orderBy("hour")


def distinct_categories(events: DataFrame) -> DataFrame:
    """Distinct non-NULL top-level categories, ascending."""
    return (
        events.select(_level1().alias("category"))
        .filter(F.col("category").isNotNull())
        .distinct()
        .orderBy("category")
    )


def sales_per_minute(events: DataFrame) -> DataFrame:
    """Purchase revenue per UTC minute with a purchase, labelled by the minute start."""
    return (
        purchases(events)
        .filter(F.col("event_time").isNotNull())
        .groupBy(F.date_trunc("minute", "event_time").alias("minute"))
        .agg(_money_sum().alias("total_sales"))
    )


def user_cart_counts(events: DataFrame) -> DataFrame:
    """Cart events per user; a NULL user is one group."""
    return (
        carts(events)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("cart_count"))
    )


def recent_purchases(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest purchases; ties by source file, then line, both descending.

    Spark plans this as a per-partition top-k followed by one merge of k rows each.
    """
    order = [
        F.col("event_time").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ]
    top = purchases(events).orderBy(*order).limit(k)
    return _ranked(top, order).select(
        F.col("rank").cast("int"),
        "source_file",
        "line_no",
        "event_time",
        "brand",
        clean_price("price").alias("price"),
        category_level("category_code", 2).alias("category_level2"),
    )


def activity_counters(events: DataFrame) -> DataFrame:
    """Events per non-NULL session and per non-NULL full category code, in one pass.

    Each event contributes one (kind, name) pair per key, so the scan and the shuffle
    happen once for both counters.
    """
    pairs = F.array(
        F.struct(F.lit("session").alias("kind"), F.col("user_session").alias("name")),
        F.struct(F.lit("category").alias("kind"), F.col("category_code").alias("name")),
    )
    return (
        events.select(F.explode(pairs).alias("_p"))
        .select("_p.kind", "_p.name")
        .filter(F.col("name").isNotNull())
        .groupBy("kind", "name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    )


def sales_by_category(events: DataFrame) -> DataFrame:
    """Purchase revenue per top-level category with no limit; the NULL group is kept."""
    return (
        purchases(events)
        .groupBy(_level1().alias("category"))
        .agg(_money_sum().alias("total_sales"))
    )


def customer_features(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Activity counts, spend and habits per (user_id, user_session).

    Two plain hash aggregations: first per (user, session, UTC day), which collapses a
    hot session to one row per day before the shuffle, then per (user, session). The
    number of day rows gives the distinct active days, and seven weekday counters give
    the busiest weekday (the lowest number on ties) without per-group sets or maps.
    """
    exact, rest = money_parts("price")
    bought = is_event("event_type", "purchase")
    per_day = events.groupBy("user_id", "user_session", F.to_date("event_time").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_event("event_type", "view")).alias("_views"),
        F.count_if(is_event("event_type", "cart")).alias("_carts"),
        F.count_if(is_event("event_type", "purchase")).alias("_purchases"),
        F.sum(exact).alias("_exact"),
        F.sum(rest).alias("_rest"),
        F.count(clean_price("price")).alias("_prices"),
        F.sum(F.when(bought, exact)).alias("_spent_exact"),
        F.sum(F.when(bought, rest)).alias("_spent_rest"),
        F.first(weekday("event_time"), ignorenulls=True).alias("_weekday"),
    )
    weekdays = range(1, 8)
    per_session = per_day.groupBy("user_id", "user_session").agg(
        F.sum("_n").alias("_n"),
        F.sum("_views").alias("_views"),
        F.sum("_carts").alias("_carts"),
        F.sum("_purchases").alias("_purchases"),
        money_total("_exact", "_rest").alias("_price_sum"),
        F.sum("_prices").alias("_prices"),
        money_total("_spent_exact", "_spent_rest").alias("_spent"),
        F.count("_day").alias("_days"),
        *[F.sum(F.when(F.col("_weekday") == d, F.col("_n")).otherwise(0)).alias(f"_wd{d}") for d in weekdays],
    )
    by_weekday = F.array(*[F.col(f"_wd{d}") for d in weekdays])
    return per_session.select(
        "user_id",
        "user_session",
        F.col("_n").cast("int").alias("total_events"),
        F.col("_views").cast("int").alias("view_count"),
        F.col("_carts").cast("int").alias("cart_count"),
        F.col("_purchases").cast("int").alias("purchase_count"),
        (F.col("_price_sum") / F.col("_prices")).alias("avg_price"),
        F.coalesce("_spent", F.lit(0.0)).alias("total_spent"),
        F.col("_days").cast("int").alias("active_days"),
        F.when(F.col("_days") > 0, F.array_position(by_weekday, F.array_max(by_weekday)))
        .cast("int")
        .alias("most_active_weekday"),
        F.lit(as_of).cast("timestamp").alias("feature_timestamp"),
    )


def event_filter(
    events: DataFrame,
    types: Iterable[str] | None = ("cart", "purchase"),
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    categories: Iterable[str] | None = None,
    require_price: bool = True,
) -> DataFrame:
    """The shared report filter: event types, a closed time range, level-1 categories
    and a usable price. Type and time conditions reach the Parquet scan as pushed filters.
    """
    out = events
    if types is not None:
        out = out.filter(F.col("event_type").isin(list(types)))
    if start is not None:
        out = out.filter(F.col("event_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.filter(F.col("event_time") <= F.lit(end).cast("timestamp"))
    if "event_date" in events.columns:
        # On the fact table the same range also prunes date partitions.
        if start is not None:
            out = out.filter(F.col("event_date") >= F.to_date(F.lit(start).cast("timestamp")))
        if end is not None:
            out = out.filter(F.col("event_date") <= F.to_date(F.lit(end).cast("timestamp")))
    out = out.withColumn("category_level1", _level1())
    if categories is not None:
        out = out.filter(F.col("category_level1").isin(list(categories)))
    if require_price:
        out = out.filter(F.col("price").isNotNull() & ~F.isnan("price"))
    return out


def training_extract(events: DataFrame) -> DataFrame:
    """Cart and purchase rows with the columns training needs."""
    return events.filter(F.col("event_type").isin("cart", "purchase")).select(
        "source_file",
        "line_no",
        "user_session",
        "event_time",
        "event_type",
        clean_price("price").alias("price"),
        weekday("event_time").alias("event_weekday"),
        category_level("category_code", 1).alias("category_level1"),
        category_level("category_code", 2).alias("category_level2"),
        "category_code",
    )


def category_funnel(events: DataFrame) -> DataFrame:
    """Per top-level category and UTC day: sessions that viewed, carted and purchased,
    with view-to-cart and cart-to-purchase rates.

    First one row per (category, day, session) with three flags - combined map-side, so
    a crawler session collapses early - then a sum per (category, day). Events without a
    session or a top-level category are left out.
    """
    flags = (
        events.filter(F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
        .withColumn("category", _level1())
        .filter(F.col("category").isNotNull())
        .groupBy("category", F.to_date("event_time").alias("day"), "user_session")
        .agg(
            F.max(is_event("event_type", "view").cast("int")).alias("_v"),
            F.max(is_event("event_type", "cart").cast("int")).alias("_c"),
            F.max(is_event("event_type", "purchase").cast("int")).alias("_p"),
        )
    )
    per_day = flags.groupBy("category", "day").agg(
        F.sum("_v").cast("bigint").alias("viewing_sessions"),
        F.sum("_c").cast("bigint").alias("carting_sessions"),
        F.sum("_p").cast("bigint").alias("buying_sessions"),
    )
    return per_day.select(
        "*",
        F.round(F.try_divide(F.col("carting_sessions").cast("double"), F.col("viewing_sessions")), 4)
        .alias("view_to_cart"),
        F.round(F.try_divide(F.col("buying_sessions").cast("double"), F.col("carting_sessions")), 4)
        .alias("cart_to_purchase"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Per week of first purchase and number of weeks after it: customers who bought again.

    Purchases first collapse to one row per customer and week, so the window over a customer
    holds at most one row per week however much they buy. Purchases without a customer or a
    time are left out.
    """
    week = F.to_date(F.date_trunc("week", "event_time"))
    weeks = (
        purchases(events)
        .filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", week.alias("week"))
        .distinct()
    )
    first = F.min("week").over(Window.partitionBy("user_id"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    buyers = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", later.alias("weeks_later"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("buyers"))
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_week"))
    return buyers.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention")
    )
