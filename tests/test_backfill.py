"""Export replay: slicing, sampling, re-dating, ids, JSON and the fact table."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from basketflow.operators import backfill as ops
from basketflow.plans import backfill
from basketflow.sources.tables import shop_events
from tests.conftest import data_dir, duck, frames_equal, spark_rows


@pytest.mark.parametrize("name,sql", [
    ("export_segment_slice", backfill.EXPORT_SEGMENT_SLICE_SQL),
    ("export_time_rebase", backfill.EXPORT_TIME_REBASE_SQL),
    ("export_to_fact_table", backfill.EXPORT_TO_FACT_TABLE_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, folder, name, sql):
    path = data_dir(folder)
    got = spark_rows(getattr(backfill, name)(spark, path))
    want = duck(path).execute(sql).fetchdf()
    frames_equal(got, want)


def test_fact_table_rerun_replaces(spark):
    path = data_dir("sf0.001")
    first = backfill.export_to_fact_table(spark, path).count()
    second = backfill.export_to_fact_table(spark, path).count()
    assert first == second == shop_events(spark, path).count()


def test_segments_overlap_and_bounds(spark):
    rows = [("f", n) for n in (1, 2, 10_000_001, 10_000_002, 20_000_001, 20_000_002,
                               30_000_001, 30_000_002, 50_000_001, 50_000_002)]
    df = spark.createDataFrame(rows, "source_file string, line_no long")
    got = sorted((r.line_no, r.segment) for r in ops.slice_segments(df).collect())
    assert got == [
        (2, 1), (10_000_001, 1), (10_000_002, 2), (20_000_001, 2), (20_000_002, 2),
        (20_000_002, 3), (30_000_001, 2), (30_000_001, 3), (30_000_002, 3), (50_000_001, 3),
    ]


def test_sample_is_repeatable_and_within_tolerance(spark):
    path = data_dir("sf0.01")
    events = shop_events(spark, path)
    total = events.count()
    a = backfill.export_sample(spark, path)
    b = backfill.export_sample(spark, path)
    kept = a.count()
    assert abs(kept - total / 10) <= 0.03 * total / 10 + 30
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    other = ops.sample_rows(events, 0.1, 7, ["source_file", "line_no"]).select("source_file", "line_no")
    assert a.exceptAll(other).count() > 0
    by_type = (
        events.join(a.withColumn("k", F.lit(1)), ["source_file", "line_no"], "left")
        .groupBy("event_type").agg(F.count("*").alias("n"), F.count("k").alias("kept"))
        .collect()
    )
    for r in by_type:
        if r.n >= 10_000:
            assert abs(r.kept / r.n - 0.1) <= 0.01


def test_event_ids_distinct_and_stable(spark):
    path = data_dir("odd")
    a = backfill.export_event_ids(spark, path)
    assert a.select("event_id").distinct().count() == a.count()
    assert a.filter(F.col("event_id").isNull()).count() == 0
    b = backfill.export_event_ids(spark, path)
    assert a.exceptAll(b).count() == 0


def test_json_round_trip(spark):
    path = data_dir("odd")
    enc = {(r.source_file, r.line_no): r.value for r in backfill.event_json_encode(spark, path).collect()}
    src = shop_events(spark, path).collect()
    for r in src:
        obj = json.loads(enc[(r.source_file, r.line_no)])
        assert set(obj) == {"event_time", "event_type", "product_id", "category_code", "brand",
                            "price", "user_id", "user_session"}
        assert obj["event_time"] == r.event_time.strftime("%Y-%m-%d %H:%M:%S")
        for k in ("event_type", "product_id", "category_code", "brand", "user_id", "user_session"):
            assert obj[k] == getattr(r, k), k
        price = None if r.price is None or r.price != r.price else r.price
        assert obj["price"] == price


def test_backfill_union_segments_and_shift(spark):
    path = data_dir("sf0.01")
    got = backfill.backfill_union(spark, path)
    eligible = backfill.export_segment_slice(spark, path).groupBy("segment").count().collect()
    kept = {r.segment: r["count"] for r in got.groupBy("segment").count().collect()}
    for r in eligible:
        assert abs(kept.get(r.segment, 0) - r["count"] / 10) <= 0.03 * r["count"] / 10 + 30
    src = shop_events(spark, path).select("source_file", "line_no", F.col("event_time").alias("t0"))
    shifts = {1: 1827 - 112, 2: 1827 - 56, 3: 1827}
    for r in got.join(src, ["source_file", "line_no"]).limit(200).collect():
        assert r.event_time == r.t0.replace(microsecond=0) + dt.timedelta(days=shifts[r.segment])
    assert got.select("event_id").distinct().count() == got.count()


def test_publish_reads_back_what_was_kept(spark):
    path = data_dir("sf0.001")
    published = backfill.export_backfill_publish(spark, path)
    union = backfill.backfill_union(spark, path)
    assert published.count() == union.count()
    keys = ["source_file", "line_no", "segment", "event_id"]
    assert published.select(*keys).exceptAll(union.select(*keys)).count() == 0
    row = published.first()
    obj = json.loads(row.value)
    assert obj["event_id"] == row.event_id and len(obj) == 9


def test_rebase_keeps_weekday_and_time_of_day(spark):
    path = data_dir("odd")
    got = backfill.export_time_rebase(spark, path).join(shop_events(spark, path), ["source_file", "line_no"])
    bad = got.filter(
        (F.dayofweek("new_event_time") != F.dayofweek("event_time"))
        | (F.date_format("new_event_time", "HH:mm:ss") != F.date_format("event_time", "HH:mm:ss"))
    )
    assert bad.count() == 0
