"""Readers for the shop's tables in a table folder (one Parquet file or folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical export: one row per export line, identified by (source_file, line_no)."""
    return read_table(spark, data_dir, "shop_events")


def wire_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A captured message topic, identified by (partition, offset)."""
    return read_table(spark, data_dir, "wire_messages")


def minute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-minute purchase totals."""
    return read_table(spark, data_dir, "minute_sales").select(
        F.col("minute").cast("timestamp").alias("minute"),
        F.col("total_sales").cast("double").alias("total_sales"),
    )


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log as stored: every field is text."""
    return read_table(spark, data_dir, "prediction_log")
