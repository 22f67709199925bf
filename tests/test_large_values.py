"""Exact results where inputs outgrow samples, number ranges or file numbering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow.operators.ordering import running_total_before
from basketflow.operators.reports import conversion_rate, sales_per_minute
from basketflow.sources.export_csv import scan_export_csv
from basketflow.sources.messages import message_events


def test_running_totals_are_exact_beyond_the_range_sample(spark):
    rows = spark.range(0, 400_000, 1, 16).select(F.xxhash64("id").alias("k"), F.lit(1).alias("one"), F.lit("x" * 20).alias("extra"))
    reuse = "spark.sql.exchange.reuse"
    spark.conf.set(reuse, "false")
    try:
        got = running_total_before(rows, ["k"], "one", "below").agg(F.count_distinct("below"), F.min("below"), F.max("below")).first()
    finally:
        spark.conf.unset(reuse)
    assert tuple(got) == (400_000, 0, 399_999)


def test_one_huge_price_is_summed(spark):
    at = dt.datetime(2024, 6, 1, 12, 0, 5)
    events = spark.createDataFrame([(at, "purchase", 1e17), (at, "purchase", 2.5), (at, "purchase", None)], "event_time timestamp, event_type string, price double")
    assert sales_per_minute(events).first()["total_sales"] == pytest.approx(1e17)


def test_conversion_is_rounded_once(spark):
    events = spark.range(20_001).select(F.when(F.col("id") == 0, "purchase").otherwise("view").alias("event_type"))
    assert float(conversion_rate(events).first()["conversion_pct"]) == 0.0
    assert conversion_rate(events.limit(0)).first()["conversion_pct"] is None


@pytest.mark.parametrize("payload", [
    "{'event_id':'x'}", '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"} x}', '{"event_id":"a"}}', '{"event_id":"a"},{"event_id":"b"}', '[{"event_id":"a"}]',
])
def test_payloads_that_are_not_one_object_decode_to_nothing(spark, payload):
    row = spark.createDataFrame([(bytearray(payload.encode()), 0, 1)], "value binary, partition int, offset bigint")
    assert message_events(row).first()["event_id"] is None


def test_prices_are_plain_numbers(spark):
    texts = ['"Infinity"', "Infinity", '"12.5d"', "12.5", "1.5e2", "NaN", '"NaN"', "null"]
    rows = spark.createDataFrame([(bytearray(f'{{"price": {x}}}'.encode()), 0, i) for i, x in enumerate(texts)], "value binary, partition int, offset bigint")
    assert [r["price"] for r in message_events(rows).orderBy("offset").collect()] == [None, None, None, 12.5, 150.0, None, None, None]


def test_export_files_may_order_their_columns_differently(spark, tmp_path):
    names = ["event_time", "event_type", "product_id", "category_code", "brand", "price", "user_id", "user_session"]
    values = ["2023-10-01 00:00:00 UTC", "view", "7", "a.b", "x", "1.5", "9", "s"]
    (tmp_path / "a.csv").write_text(",".join(names) + "\n" + ",".join(values) + "\n")
    (tmp_path / "b.csv").write_text(",".join(["extra", *names[::-1]]) + "\n" + ",".join(["e", *values[::-1]]) + "\n")
    got = scan_export_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).drop("source_file").collect()
    assert len(got) == 2 and got[0] == got[1] and got[0]["price"] == 1.5
