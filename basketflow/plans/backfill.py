"""Loading and replaying the historical export."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import backfill
from basketflow.session import run_folder, use_utc, work_root
from basketflow.sources import fact
from basketflow.sources.export_csv import scan_export_csv
from basketflow.sources.tables import shop_events
from basketflow.sources.topic import TopicSource, publish

REPLAY_AS_OF = dt.date(2024, 12, 1)
EXPORT_END = dt.date(2023, 11, 30)
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return shop_events(spark, data_dir)


def export_segment_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which replay segments each export line falls in (a line can be in two)."""
    return backfill.slice_segments(_events(spark, data_dir)).select(
        "source_file", "line_no", F.col("segment").cast("int")
    )


def export_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines kept by the seeded one-in-ten sample."""
    return backfill.sample_rows(
        _events(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED, ["source_file", "line_no"]
    ).select("source_file", "line_no")


def export_time_rebase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export event moved forward by whole weeks, so that the export's last day lands
    within a week before the replay date."""
    days = backfill.week_shift_days(REPLAY_AS_OF, EXPORT_END)
    return _events(spark, data_dir).select(
        "source_file", "line_no", backfill.shift_time("event_time", days).alias("new_event_time")
    )


def export_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable, unique event id for every export line."""
    return _events(spark, data_dir).select(
        "source_file", "line_no", backfill.stable_event_id("source_file", "line_no").alias("event_id")
    )


def event_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export event as one JSON message with every field written out."""
    events = _events(spark, data_dir)
    return events.select("source_file", "line_no", backfill.json_message(events).alias("value"))


def backfill_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All kept (line, segment) pairs of the replay, re-dated and typed."""
    return backfill.backfill_events(
        _events(spark, data_dir), REPLAY_AS_OF, SAMPLE_FRACTION, SAMPLE_SEED
    )


def publish_backfill(events: DataFrame, target: TopicSource) -> None:
    """Publish backfill events as JSON messages; provenance travels in message headers."""
    headers = F.array(
        F.struct(F.lit("source_file").alias("key"), F.col("source_file").cast("binary").alias("value")),
        F.struct(F.lit("line_no").alias("key"), F.col("line_no").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("segment").alias("key"), F.col("segment").cast("string").cast("binary").alias("value")),
    )
    publish(
        events.select(
            backfill.json_message(events, with_id=True).alias("value"),
            headers.alias("headers"),
            F.col("event_id").alias("partition_key"),
        ),
        target,
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Published messages with their provenance headers unpacked."""
    msgs = spark.read.parquet(folder)
    h = F.map_from_entries("headers")
    return msgs.select(
        F.col("value").cast("string").alias("value"),
        h["source_file"].cast("string").alias("source_file"),
        h["line_no"].cast("string").cast("bigint").alias("line_no"),
        h["segment"].cast("string").cast("int").alias("segment"),
    ).select(
        "source_file",
        "line_no",
        "segment",
        F.get_json_object("value", "$.event_id").alias("event_id"),
        "value",
    )


def export_backfill_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export into a new folder topic and return what was published."""
    folder = run_folder(spark, "backfill_topic") + "/topic"
    publish_backfill(backfill_union(spark, data_dir), TopicSource(folder))
    return read_published(spark, folder)


def backfill_csv_files(
    spark: SparkSession, paths: list[str], target: TopicSource, as_of: dt.date = REPLAY_AS_OF
) -> None:
    """The replay straight from export CSV files; missing files are reported and skipped."""
    use_utc(spark)
    export = scan_export_csv(spark, paths)
    publish_backfill(backfill.backfill_events(export, as_of, SAMPLE_FRACTION, SAMPLE_SEED), target)


def fact_root(spark: SparkSession, data_dir: str) -> str:
    """The fact table belonging to one table folder (stable across reruns)."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/basketflow/tables/{digest}/raw_events"


def export_to_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the fact table (replacing a previous load) and read it back."""
    rows = fact.to_fact_rows(_events(spark, data_dir), ["source_file", "line_no"])
    root = fact_root(spark, data_dir)
    fact.replace_origin(rows, root, "export")
    return fact.read_fact(spark, root, "export").select(
        "source_file", "line_no", *fact.FACT_COLUMNS
    )


# Equivalent SQL (DuckDB) over the tables as views.
EXPORT_SEGMENT_SLICE_SQL = """
SELECT source_file, line_no, s.segment::INT AS segment
FROM shop_events, (VALUES (1, 1, 10000000), (2, 10000001, 20000000), (3, 20000001, 30000000))
     AS s(segment, start_row, row_count)
WHERE line_no - 1 >= s.start_row AND line_no - 1 < s.start_row + s.row_count
"""

EXPORT_TIME_REBASE_SQL = """
SELECT source_file, line_no,
       date_trunc('second', timezone('UTC', event_time) + INTERVAL 364 DAY) AS new_event_time
FROM shop_events
"""

EXPORT_TO_FACT_TABLE_SQL = """
SELECT source_file, line_no, event_time, event_type, product_id::INT AS product_id,
       category_code, brand, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       user_id, user_session,
       split_part(category_code, '.', 1) AS category_level1,
       CASE WHEN strpos(category_code, '.') > 0 THEN split_part(category_code, '.', 2) END
         AS category_level2,
       (dayofweek(timezone('UTC', event_time)) + 1)::INT AS event_weekday,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM shop_events
"""
