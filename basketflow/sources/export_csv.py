"""Reading the historical export from CSV files."""

from __future__ import annotations

import logging

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions import parse_event_time
from basketflow.sources.files import hadoop_path
from basketflow.schema import EXPORT_EVENT_COLUMNS

log = logging.getLogger(__name__)


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist; each missing one is reported and skipped."""
    found = []
    for p in paths:
        hp, fs = hadoop_path(spark, p)
        statuses = fs.globStatus(hp)
        if statuses is None or len(statuses) == 0:
            log.warning("export file %s does not exist; skipped", p)
            continue
        found.append(p)
    return found


def _physical_line_numbers(df: DataFrame) -> DataFrame:
    """Line number of every data row within its file, computed in parallel.

    Rows of one input split are contiguous and in file order inside a task, and the
    task's ``monotonically_increasing_id`` counts them. Each split's first id and row
    count give its offset within the file (a window over one row per split).
    """
    with_id = df.withColumn("_id", F.monotonically_increasing_id())
    splits = with_id.groupBy("_file", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return (
        with_id.join(F.broadcast(splits), ["_file", "_block"])
        .withColumn("_line", F.col("_id") - F.col("_first") + F.col("_before") + 2)
        .drop("_id", "_first", "_rows", "_before")
    )


def scan_export_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The eight event columns of export CSV files, matched by header name.

    Files may order their columns differently or carry extra ones (``category_id`` among
    them), which are ignored; every field is read as text and typed here, so an empty field
    is NULL and bad values never fail the job. ``source_file`` is the file name and
    ``line_no`` the file's own line number column when it carries one, else the physical
    line (the header is line 1).
    """
    found = existing_paths(spark, paths)
    if not found:
        raise FileNotFoundError(f"none of the export files exist: {paths}")
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in found:
        header = tuple(spark.read.option("header", True).csv(path).columns)
        by_header.setdefault(header, []).append(path)
    return reduce(DataFrame.unionByName, (_scan_alike(spark, alike) for alike in by_header.values()))


def _scan_alike(spark: SparkSession, found: list[str]) -> DataFrame:
    """Scans export files that share one header."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .csv(found)
    )
    raw = raw.select(
        *[F.col(f"`{c}`") for c in raw.columns],
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    missing = [c for c in EXPORT_EVENT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"export files lack columns {missing}")
    if "line_no" in raw.columns:
        raw = raw.withColumn("_line", F.col("line_no").try_cast("bigint"))
    else:
        raw = _physical_line_numbers(raw)
    return raw.select(
        F.col("_file").alias("source_file"),
        F.col("_line").alias("line_no"),
        parse_event_time("event_time").alias("event_time"),
        "event_type",
        F.col("product_id").try_cast("bigint").alias("product_id"),
        "category_code",
        "brand",
        F.col("price").try_cast("double").alias("price"),
        F.col("user_id").try_cast("bigint").alias("user_id"),
        "user_session",
    )
