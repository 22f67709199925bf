"""Dashboard panels and analytics tables over the historical export."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import forecast, reports
from basketflow.session import use_utc, work_root
from basketflow.sources.sinks import read_back, replace_table
from basketflow.sources.tables import shop_events

UTC = dt.timezone.utc


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return shop_events(spark, data_dir)


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline panel: events, purchases and purchases as a share of all events."""
    return reports.conversion_rate(_events(spark, data_dir))


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight brands with the most purchases."""
    return reports.brand_share(_events(spark, data_dir), k=8)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per calendar month."""
    return reports.monthly_revenue(_events(spark, data_dir))


def latest_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the most recent month that has any."""
    return reports.latest_month_revenue(_events(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per price tier over all named top-level categories."""
    return reports.price_tiers(_events(spark, data_dir))


def price_tiers_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price tiers within the dashboard's preselected category."""
    return reports.price_tiers(_events(spark, data_dir), categories=["electronics"])


def category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven top-level categories with the most purchase revenue."""
    return reports.category_leaderboard(_events(spark, data_dir), k=7)


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of every type per day of the week."""
    return reports.weekday_activity(_events(spark, data_dir))


def hourly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and highest purchase price per hour with purchases."""
    return reports.hourly_price_stats(_events(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving mean and maximum of hourly purchase prices over three purchase hours."""
    return reports.price_trend(reports.hourly_price_stats(_events(spark, data_dir)))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-level categories offered as dashboard filter choices."""
    return reports.distinct_categories(_events(spark, data_dir))


def sales_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per minute with purchases."""
    return reports.sales_per_minute(_events(spark, data_dir))


def user_cart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events per user over the whole history."""
    return reports.user_cart_counts(_events(spark, data_dir))


def recent_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest purchases."""
    return reports.recent_purchases(_events(spark, data_dir), k=10)


def activity_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per session and per category code: the state behind online features."""
    return reports.activity_counters(_events(spark, data_dir))


def event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts and purchases from 2023-10-15 to 2023-11-15 (both included) in electronics
    and appliances, with a usable price."""
    return reports.event_filter(
        _events(spark, data_dir),
        types=["cart", "purchase"],
        start=dt.datetime(2023, 10, 15, tzinfo=UTC),
        end=dt.datetime(2023, 11, 15, tzinfo=UTC),
        categories=["electronics", "appliances"],
        require_price=True,
    ).select("source_file", "line_no", "event_time", "event_type", "category_level1", "price")


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session funnel (view, cart, purchase) per top-level category."""
    return reports.category_funnel(_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a week, how many bought again in each later week."""
    return reports.cohort_retention(_events(spark, data_dir))


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart and purchase events with the columns model training reads."""
    return reports.training_extract(_events(spark, data_dir))


# Equivalent SQL (DuckDB) for the panels above, over the tables as views. ``t`` is the
# event time as a UTC wall-clock timestamp; ``l1``/``l2`` are the category levels.
_EVENTS_CTE = """
WITH e AS (
  SELECT *,
         timezone('UTC', event_time) AS t,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS p,
         split_part(category_code, '.', 1) AS l1,
         CASE WHEN strpos(category_code, '.') > 0 THEN split_part(category_code, '.', 2) END AS l2
  FROM shop_events
)
"""

CONVERSION_RATE_SQL = """
SELECT COUNT(*)::BIGINT AS total_events,
       COUNT(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       ROUND(CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS DECIMAL(38,0)) * 100
             / NULLIF(COUNT(*), 0), 2)::DECIMAL(10,2) AS conversion_pct
FROM shop_events
"""

BRAND_SHARE_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY purchases DESC, brand))::INT AS rank, brand, purchases
FROM (SELECT brand, COUNT(*)::BIGINT AS purchases FROM shop_events
      WHERE event_type = 'purchase' AND brand IS NOT NULL GROUP BY brand)
ORDER BY purchases DESC, brand LIMIT 8
"""

MONTHLY_REVENUE_SQL = _EVENTS_CTE + """
SELECT date_trunc('month', t) AS month, SUM(CAST(p AS DECIMAL(18,2)))::DOUBLE AS revenue
FROM e WHERE event_type = 'purchase' GROUP BY 1 ORDER BY 1
"""

LATEST_MONTH_REVENUE_SQL = _EVENTS_CTE + """
SELECT month, revenue FROM (
  SELECT date_trunc('month', t) AS month, SUM(CAST(p AS DECIMAL(18,2)))::DOUBLE AS revenue
  FROM e WHERE event_type = 'purchase' GROUP BY 1)
WHERE revenue IS NOT NULL ORDER BY month DESC LIMIT 1
"""

_TIER_CASE = """
CASE WHEN p < 50 THEN '1. Budget (<$50)'
     WHEN p <= 150 THEN '2. Entry ($50-$150)'
     WHEN p <= 500 THEN '3. Mid-Range ($150-$500)'
     WHEN p <= 1000 THEN '4. Premium ($500-$1000)'
     ELSE '5. Luxury ($1000+)' END
"""

PRICE_TIERS_SQL = _EVENTS_CTE + f"""
SELECT {_TIER_CASE} AS tier, COUNT(*)::BIGINT AS purchases
FROM e WHERE event_type = 'purchase' AND l1 IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PRICE_TIERS_SELECTED_SQL = _EVENTS_CTE + f"""
SELECT {_TIER_CASE} AS tier, COUNT(*)::BIGINT AS purchases
FROM e WHERE event_type = 'purchase' AND l1 = 'electronics' GROUP BY 1 ORDER BY 1
"""

CATEGORY_LEADERBOARD_SQL = _EVENTS_CTE + """
SELECT (ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, category))::INT AS rank,
       category, revenue
FROM (SELECT l1 AS category, SUM(CAST(p AS DECIMAL(18,2)))::DOUBLE AS revenue
      FROM e WHERE event_type = 'purchase' AND l1 IS NOT NULL GROUP BY 1)
ORDER BY revenue DESC NULLS LAST, category LIMIT 7
"""

WEEKDAY_ACTIVITY_SQL = _EVENTS_CTE + """
SELECT dayofweek(t)::INT AS day_index, dayname(t) AS day_name, COUNT(*)::BIGINT AS events
FROM e WHERE t IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

HOURLY_PRICE_STATS_SQL = _EVENTS_CTE + """
SELECT date_trunc('hour', t) AS hour,
       SUM(CAST(p AS DECIMAL(18,2)))::DOUBLE / COUNT(p) AS avg_price,
       MAX(p) AS max_price
FROM e WHERE event_type = 'purchase' AND t IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PRICE_TREND_SQL = _EVENTS_CTE + """
SELECT hour,
       AVG(avg_price) OVER w AS avg_price_3,
       MAX(max_price) OVER w AS max_price_3
FROM (SELECT date_trunc('hour', t) AS hour,
             SUM(CAST(p AS DECIMAL(18,2)))::DOUBLE / COUNT(p) AS avg_price,
             MAX(p) AS max_price
      FROM e WHERE event_type = 'purchase' AND t IS NOT NULL GROUP BY 1)
WINDOW w AS (ORDER BY hour ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY hour
"""

DISTINCT_CATEGORIES_SQL = _EVENTS_CTE + """
SELECT DISTINCT l1 AS category FROM e WHERE l1 IS NOT NULL ORDER BY 1
"""

SALES_PER_MINUTE_SQL = _EVENTS_CTE + """
SELECT date_trunc('minute', t) AS minute, SUM(CAST(p AS DECIMAL(18,2)))::DOUBLE AS total_sales
FROM e WHERE event_type = 'purchase' AND t IS NOT NULL GROUP BY 1
"""

USER_CART_COUNTS_SQL = """
SELECT user_id, COUNT(*)::BIGINT AS cart_count FROM shop_events
WHERE event_type = 'cart' GROUP BY 1
"""

RECENT_PURCHASES_SQL = _EVENTS_CTE + """
SELECT (ROW_NUMBER() OVER (ORDER BY event_time DESC, source_file DESC, line_no DESC))::INT AS rank,
       source_file, line_no, event_time, brand, p AS price, l2 AS category_level2
FROM e WHERE event_type = 'purchase'
ORDER BY event_time DESC, source_file DESC, line_no DESC LIMIT 10
"""

ACTIVITY_COUNTERS_SQL = """
SELECT 'session' AS kind, user_session AS name, COUNT(*)::BIGINT AS events
FROM shop_events WHERE user_session IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'category', category_code, COUNT(*)::BIGINT
FROM shop_events WHERE category_code IS NOT NULL GROUP BY 2
"""

EVENT_FILTER_SQL = _EVENTS_CTE + """
SELECT source_file, line_no, event_time, event_type, l1 AS category_level1, price
FROM e
WHERE event_type IN ('cart', 'purchase')
  AND t BETWEEN TIMESTAMP '2023-10-15 00:00:00' AND TIMESTAMP '2023-11-15 00:00:00'
  AND l1 IN ('electronics', 'appliances')
  AND p IS NOT NULL
"""

TRAINING_EXTRACT_SQL = _EVENTS_CTE + """
SELECT source_file, line_no, user_session, event_time, event_type, p AS price,
       dayofweek(t)::INT + 1 AS event_weekday, l1 AS category_level1, l2 AS category_level2,
       category_code
FROM e WHERE event_type IN ('cart', 'purchase')
"""


# ---------------------------------------------------------------- analytics tables

FEATURES_AS_OF = dt.datetime(2024, 1, 1, tzinfo=UTC)


def analytics_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable location of an analytics table built from one table folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/basketflow/tables/{digest}/{name}"


def demand_forecast(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2023, 11, 24)) -> DataFrame:
    """Expected and actual purchases per top-level category for the week from ``start``."""
    return forecast.demand_forecast(_events(spark, data_dir), start)


def customer_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer feature table (replacing its previous content) and read it back."""
    table = reports.customer_features(_events(spark, data_dir), FEATURES_AS_OF)
    path = analytics_table_path(spark, data_dir, "customer_features")
    return read_back(spark, replace_table(table, path))


def sales_by_category_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales-by-category table (replacing its previous content) and read it back."""
    table = reports.sales_by_category(_events(spark, data_dir))
    path = analytics_table_path(spark, data_dir, "sales_by_category")
    return read_back(spark, replace_table(table, path))


CUSTOMER_FEATURES_BUILD_SQL = _EVENTS_CTE + """
, wd AS (
  SELECT user_id, user_session, dayofweek(t) + 1 AS w, COUNT(*) AS n FROM e GROUP BY 1, 2, 3
), top AS (
  SELECT user_id, user_session, MIN(w) AS w FROM (
    SELECT *, MAX(n) OVER (PARTITION BY user_id, user_session) AS m FROM wd) WHERE n = m
  GROUP BY 1, 2
)
SELECT e.user_id, e.user_session,
       COUNT(*)::INT AS total_events,
       COUNT(*) FILTER (WHERE event_type = 'view')::INT AS view_count,
       COUNT(*) FILTER (WHERE event_type = 'cart')::INT AS cart_count,
       COUNT(*) FILTER (WHERE event_type = 'purchase')::INT AS purchase_count,
       SUM(CAST(p AS DECIMAL(18,2)))::DOUBLE / COUNT(p) AS avg_price,
       COALESCE(SUM(CAST(p AS DECIMAL(18,2))) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE
         AS total_spent,
       COUNT(DISTINCT CAST(t AS DATE))::INT AS active_days,
       MIN(top.w)::INT AS most_active_weekday,
       TIMESTAMP '2024-01-01 00:00:00' AS feature_timestamp
FROM e JOIN top ON e.user_id = top.user_id
              AND e.user_session IS NOT DISTINCT FROM top.user_session
GROUP BY 1, 2
"""

SALES_BY_CATEGORY_BUILD_SQL = _EVENTS_CTE + """
SELECT l1 AS category, SUM(CAST(p AS DECIMAL(18,2)))::DOUBLE AS total_sales
FROM e WHERE event_type = 'purchase' GROUP BY 1
"""

CATEGORY_FUNNEL_SQL = _EVENTS_CTE + """
SELECT category, day,
       SUM(v)::BIGINT AS viewing_sessions, SUM(c)::BIGINT AS carting_sessions,
       SUM(b)::BIGINT AS buying_sessions,
       ROUND(CASE WHEN SUM(v) > 0 THEN SUM(c)::DOUBLE / SUM(v) END, 4) AS view_to_cart,
       ROUND(CASE WHEN SUM(c) > 0 THEN SUM(b)::DOUBLE / SUM(c) END, 4) AS cart_to_purchase
FROM (SELECT l1 AS category, CAST(t AS DATE) AS day, user_session,
             MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
             MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
             MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS b
      FROM e WHERE user_session IS NOT NULL AND t IS NOT NULL AND l1 IS NOT NULL
      GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = _EVENTS_CTE + """
, w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', t) AS DATE) AS week
        FROM e WHERE event_type = 'purchase' AND user_id IS NOT NULL AND t IS NOT NULL),
f AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later,
       cohort_size, COUNT(*)::BIGINT AS buyers, COUNT(*)::DOUBLE / cohort_size AS retention
FROM w JOIN f USING (user_id) JOIN s USING (cohort_week)
GROUP BY 1, 2, 3
"""
