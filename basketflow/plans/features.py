"""Cart features over the historical export, as used to train the purchase model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import features
from basketflow.session import use_utc
from basketflow.sources.tables import shop_events


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return shop_events(spark, data_dir)


def cart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cart labelled 1 when its session contains a purchase."""
    return features.cart_labels(_events(spark, data_dir))


def session_activity_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event, its session's events at strictly earlier times."""
    return features.session_activity_before(_events(spark, data_dir))


def category_daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category code and day, the code's events on all earlier days."""
    return features.category_daily_popularity(_events(spark, data_dir))


def price_vs_category_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cart's price over the mean cart price of its category code."""
    return features.price_vs_category_avg(_events(spark, data_dir))


def cart_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and weekend flag of each cart."""
    return features.cart_calendar_features(_events(spark, data_dir))


def cart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model input of each labelled cart, before encoding."""
    return features.cart_features(_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily carts without a purchase in their session, per top-level category."""
    return features.cart_abandonment(_events(spark, data_dir))


# Equivalent SQL (DuckDB) over the tables as views.
_CTE = """
WITH e AS (
  SELECT *, timezone('UTC', event_time) AS t,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS p
  FROM shop_events
),
bought AS (
  SELECT DISTINCT user_session FROM shop_events
  WHERE event_type = 'purchase' AND user_session IS NOT NULL
),
means AS (
  SELECT category_code, SUM(CAST(p AS DECIMAL(18,2)))::DOUBLE / COUNT(p) AS category_mean
  FROM e WHERE event_type = 'cart' AND category_code IS NOT NULL GROUP BY 1
),
daily AS (
  SELECT category_code, CAST(t AS DATE) AS day, COUNT(*)::BIGINT AS day_events
  FROM e WHERE category_code IS NOT NULL GROUP BY 1, 2
),
popular AS (
  SELECT *, COALESCE(SUM(day_events) OVER (PARTITION BY category_code ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS popularity
  FROM daily
),
activity AS (
  SELECT source_file, line_no,
         CASE WHEN user_session IS NULL THEN 0 ELSE
           COUNT(*) OVER (PARTITION BY user_session ORDER BY event_time
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           - COUNT(*) OVER (PARTITION BY user_session, event_time) END::BIGINT AS activity_before
  FROM shop_events
)
"""

CART_LABELS_SQL = _CTE + """
SELECT c.source_file, c.line_no, c.user_session,
       (CASE WHEN b.user_session IS NULL THEN 0 ELSE 1 END)::INT AS label
FROM shop_events c LEFT JOIN bought b ON c.user_session = b.user_session
WHERE c.event_type = 'cart'
"""

SESSION_ACTIVITY_BEFORE_SQL = _CTE + "SELECT * FROM activity"

CATEGORY_DAILY_POPULARITY_SQL = _CTE + "SELECT category_code, day, day_events, popularity FROM popular"

PRICE_VS_CATEGORY_AVG_SQL = _CTE + """
SELECT c.source_file, c.line_no, c.category_code, m.category_mean,
       CASE WHEN m.category_mean <> 0 THEN c.p / m.category_mean END AS price_ratio
FROM e c LEFT JOIN means m ON c.category_code = m.category_code
WHERE c.event_type = 'cart'
"""

CART_CALENDAR_FEATURES_SQL = _CTE + """
SELECT source_file, line_no, hour(t)::INT AS hour, (dayofweek(t) + 1)::INT AS event_weekday,
       (CASE WHEN dayofweek(t) IN (0, 6) THEN 1 ELSE 0 END)::INT AS is_weekend
FROM e WHERE event_type = 'cart'
"""

CART_FEATURES_SQL = _CTE + """
SELECT c.source_file, c.line_no, c.user_session, c.event_time,
       (CASE WHEN b.user_session IS NULL THEN 0 ELSE 1 END)::INT AS label,
       c.p AS price,
       (dayofweek(c.t) + 1)::INT AS event_weekday,
       hour(c.t)::INT AS hour,
       (CASE WHEN dayofweek(c.t) IN (0, 6) THEN 1 ELSE 0 END)::INT AS is_weekend,
       a.activity_before AS user_activity_count,
       COALESCE(pp.popularity, 0)::BIGINT AS category_popularity,
       CASE WHEN m.category_mean <> 0 THEN c.p / m.category_mean END AS price_ratio,
       split_part(c.category_code, '.', 1) AS category_level1,
       CASE WHEN strpos(c.category_code, '.') > 0 THEN split_part(c.category_code, '.', 2) END
         AS category_level2
FROM e c
LEFT JOIN bought b ON c.user_session = b.user_session
LEFT JOIN activity a ON c.source_file = a.source_file AND c.line_no = a.line_no
LEFT JOIN popular pp ON c.category_code = pp.category_code AND CAST(c.t AS DATE) = pp.day
LEFT JOIN means m ON c.category_code = m.category_code
WHERE c.event_type = 'cart'
"""

CART_ABANDONMENT_SQL = _CTE + """
SELECT split_part(c.category_code, '.', 1) AS category, CAST(c.t AS DATE) AS day,
       COUNT(*)::BIGINT AS carts,
       COUNT(*) FILTER (WHERE b.user_session IS NULL)::BIGINT AS abandoned,
       ROUND(COUNT(*) FILTER (WHERE b.user_session IS NULL)::DOUBLE / COUNT(*), 4) AS abandonment_rate
FROM e c LEFT JOIN bought b ON c.user_session = b.user_session
WHERE c.event_type = 'cart' AND c.t IS NOT NULL
GROUP BY 1, 2
"""
