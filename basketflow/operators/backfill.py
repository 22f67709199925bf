"""Replaying the historical export as a fresh event stream.

All steps are row-local projections and filters: slicing by row position, seeded
sampling, re-dating by whole weeks and id assignment never shuffle, so a backfill scales
with the number of input splits.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions import clean_price, unit_hash

# Date that the replay counts whole weeks from. It fixes how far replayed events move.
REPLAY_ANCHOR = dt.date(2019, 11, 30)


@dataclass(frozen=True)
class Segment:
    """A slice of an export file: ``count`` rows from 1-based row ``start``; its events
    move by ``offset_days`` on top of the whole-week shift."""

    number: int
    start: int
    count: int
    offset_days: int = 0


# Replay segments: start row and row count as configured, so segments 2 and 3 overlap.
REPLAY_SEGMENTS = [
    Segment(1, 1, 10_000_000, -112),
    Segment(2, 10_000_001, 20_000_000, -56),
    Segment(3, 20_000_001, 30_000_000, 0),
]


def row_position() -> Column:
    """Row position of an export line: the header is line 1, so data row r is line r + 1."""
    return F.col("line_no") - 1


def slice_segments(df: DataFrame, segments: list[Segment] = REPLAY_SEGMENTS) -> DataFrame:
    """One output row per (row, segment) the row lies in; adds ``segment`` and
    ``offset_days``. Rows outside all segments drop out."""
    r = row_position()
    hits = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(s.number).alias("segment"),
                    F.lit(s.start).cast("bigint").alias("start"),
                    F.lit(s.count).cast("bigint").alias("count"),
                    F.lit(s.offset_days).alias("offset_days"),
                )
                for s in segments
            ]
        ),
        lambda s: (r >= s["start"]) & (r < s["start"] + s["count"]),
    )
    return (
        df.withColumn("_seg", F.explode(hits))
        .withColumn("segment", F.col("_seg.segment"))
        .withColumn("offset_days", F.col("_seg.offset_days"))
        .drop("_seg")
    )


def sample_rows(df: DataFrame, fraction: float, seed: int, keys: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided only by the
    seed and the row's key, so reruns keep the same rows."""
    return df.filter(unit_hash(seed, *keys) < F.lit(fraction))


def week_shift_days(as_of: dt.date, anchor: dt.date = REPLAY_ANCHOR, offset_days: int = 0) -> int:
    """Whole weeks from ``anchor`` to ``as_of`` in days, plus ``offset_days``."""
    return ((as_of - anchor).days // 7) * 7 + offset_days


def shift_time(ts: str | Column, days: int | Column) -> Column:
    """Move a timestamp by whole days and cut it to whole seconds."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = F.lit(days) if isinstance(days, int) else days
    return F.date_trunc("second", t + F.make_dt_interval(d))


def stable_event_id(*keys: str | Column) -> Column:
    """A UUID-shaped id derived from the key columns: equal keys give equal ids on every
    rerun, and distinct keys give distinct ids (an MD5 digest)."""
    parts = [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("")) for k in keys]
    h = F.md5(F.concat_ws("\u0001", *parts))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def json_message(df: DataFrame, with_id: bool = False) -> Column:
    """One JSON object per event with all fields written out (NULL as null); time as
    'yyyy-MM-dd HH:mm:ss' in the session time zone, NaN prices as null."""
    fields = [F.col("event_id")] if with_id else []
    fields += [
        F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        F.col("event_type"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("category_code"),
        F.col("brand"),
        clean_price("price").alias("price"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("user_session"),
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def backfill_events(
    export: DataFrame,
    as_of: dt.date,
    fraction: float = 0.1,
    seed: int = 42,
    segments: list[Segment] = REPLAY_SEGMENTS,
) -> DataFrame:
    """Every kept (row, segment) of every export file, re-dated and with an event id."""
    base = week_shift_days(as_of)
    sliced = slice_segments(export, segments)
    kept = sample_rows(sliced, fraction, seed, ["source_file", "line_no", "segment"])
    return kept.select(
        "source_file",
        "line_no",
        F.col("segment").cast("int").alias("segment"),
        stable_event_id("source_file", "line_no", "segment").alias("event_id"),
        shift_time("event_time", F.lit(base) + F.col("offset_days")).alias("event_time"),
        "event_type",
        F.col("product_id").cast("bigint").alias("product_id"),
        "category_code",
        "brand",
        clean_price("price").alias("price"),
        F.col("user_id").cast("bigint").alias("user_id"),
        "user_session",
    )
