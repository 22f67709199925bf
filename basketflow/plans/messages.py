"""Jobs over the captured message topic, the stored minute sales and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import predictions, trust
from basketflow.operators.reports import carts
from basketflow.operators.sales import minute_updates, upsert_minutes
from basketflow.schema import EVENT_COLUMNS
from basketflow.session import reliable_checkpoint, run_folder, use_utc
from basketflow.sources.fact import laid_out
from basketflow.sources.messages import decode_messages, message_events
from basketflow.sources.sinks import read_back, write_snapshot
from basketflow.sources.tables import minute_sales, prediction_log, wire_messages


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine event fields of each message as text; broken payloads give NULLs."""
    use_utc(spark)
    return decode_messages(wire_messages(spark, data_dir))


def message_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages as typed events with category levels and weekday."""
    use_utc(spark)
    return message_events(wire_messages(spark, data_dir))


def build_trusted_events(messages: DataFrame, folder: str) -> None:
    """Write three tables under ``folder`` from a topic's messages.

    ``trusted_events`` has every usable event once, by event date; ``quarantine`` the position,
    raw value and reason of unusable messages; ``report`` how many messages were kept, dropped
    as copies and set aside.
    """
    screened = reliable_checkpoint(trust.screened_messages(messages))
    events = trust.first_messages(screened).withColumn("event_date", F.to_date("event_time"))
    laid_out(events).write.partitionBy("event_date").parquet(f"{folder}/trusted_events")
    screened.filter("reason IS NOT NULL").select("partition", "offset", "timestamp", "value", "reason").write.parquet(f"{folder}/quarantine")
    kept = F.lit(messages.sparkSession.read.parquet(f"{folder}/trusted_events").count())
    screened.agg(F.count(F.lit(1)).alias("messages"), kept.alias("kept"), F.count("reason").alias("set_aside")).select(
        "messages", "kept", (F.col("messages") - F.col("set_aside") - F.col("kept")).alias("copies"), "set_aside"
    ).write.parquet(f"{folder}/report")


def trusted_events_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trusted event table: every event of the topic once, unusable messages set aside."""
    use_utc(spark)
    folder = run_folder(spark, "trusted_events")
    build_trusted_events(wire_messages(spark, data_dir), folder)
    return read_back(spark, f"{folder}/trusted_events").select("event_id", "partition", "offset", *EVENT_COLUMNS)


def topic_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's health per day: messages, broken, undated, sent again, late, and their delay."""
    use_utc(spark)
    return trust.topic_quality(wire_messages(spark, data_dir))


def select_cart_candidates(events: DataFrame, limit: int | None = None) -> DataFrame:
    """Carts to score: all of them, or the ``limit`` oldest (NULL times last), ties by
    partition and offset."""
    out = carts(events).select(
        "partition",
        "offset",
        "event_time",
        "user_id",
        "user_session",
        "price",
        "category_code",
        "category_level1",
        "category_level2",
        "event_weekday",
    )
    if limit is not None:
        out = out.orderBy(F.col("event_time").asc_nulls_last(), "partition", "offset").limit(limit)
    return out


def cart_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred oldest cart messages, the ones a scoring batch would take first."""
    use_utc(spark)
    return select_cart_candidates(message_events(wire_messages(spark, data_dir)), limit=100)


def _merge_minutes(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    use_utc(spark)
    updates = minute_updates(message_events(wire_messages(spark, data_dir)))
    merged = upsert_minutes(minute_sales(spark, data_dir), updates, mode=mode)
    path = write_snapshot(merged, run_folder(spark, f"minute_sales_{mode}"))
    return read_back(spark, path)


def sales_minute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message purchase totals replace stored totals; written as a new snapshot."""
    return _merge_minutes(spark, data_dir, "replace")


def sales_minute_upsert_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message purchase totals are added to stored totals; written as a new snapshot."""
    return _merge_minutes(spark, data_dir, "add")


def prediction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of entries in the prediction log."""
    return predictions.entry_count(prediction_log(spark, data_dir))


def prediction_log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 10,000 prediction log entries, typed, oldest first."""
    use_utc(spark)
    return predictions.log_tail(prediction_log(spark, data_dir), n=10_000)


def prediction_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent purchase probability in the prediction log."""
    return predictions.gauge(prediction_log(spark, data_dir))


# Equivalent SQL (DuckDB) over the tables as views.
PREDICTION_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS entries FROM prediction_log"

_LOG_CTE = """
WITH l AS (
  SELECT *,
         TRY_CAST(split_part(entry_id, '-', 1) AS BIGINT) AS ms,
         TRY_CAST(split_part(entry_id, '-', 2) AS BIGINT) AS seq,
         TRY_CAST(probability AS DOUBLE) AS prob
  FROM prediction_log
)
"""

PREDICTION_LOG_TAIL_SQL = _LOG_CTE + """
SELECT entry_id, timezone('UTC', to_timestamp(TRY_CAST(ts AS BIGINT) / 1000.0)) AS ts,
       CASE WHEN isnan(prob) THEN NULL ELSE prob END AS probability,
       TRY_CAST(prediction AS INT) AS prediction,
       CASE WHEN isnan(TRY_CAST(price AS DOUBLE)) THEN NULL ELSE TRY_CAST(price AS DOUBLE) END AS price
FROM (SELECT * FROM l ORDER BY ms DESC, seq DESC LIMIT 10000)
ORDER BY ms, seq
"""

PREDICTION_GAUGE_SQL = _LOG_CTE + """
SELECT entry_id, prob AS probability FROM l
WHERE prob IS NOT NULL AND NOT isnan(prob)
ORDER BY ms DESC, seq DESC LIMIT 1
"""
