"""Message decoding, enrichment and the minute-sales merge against brute-force Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from basketflow.plans import messages
from basketflow.sources.messages import message_events
from basketflow.sources.tables import minute_sales, wire_messages
from tests import python_decoder as ref
from tests.conftest import data_dir, duck, frames_equal, spark_rows

# Awkward payloads, made up for the test; none of them may raise.
PAYLOADS = [
    ("{bad", {}),
    ('{"price": 12.5, "extra": 1}', {"price": 12.5}),
    ('{"price": NaN}', {"price": None}),
    ('{"price": "NaN"}', {"price": None}),
    ('{"event_time": "junk"}', {"event_time": None}),
    ('{"event_time": "2019-10-01 00:00:04 UTC"}',
     {"event_time": dt.datetime(2019, 10, 1, 0, 0, 4), "event_weekday": 3}),
    ('{"event_time": "2024-13-45 99:61:00"}', {"event_time": None}),
    ('{"product_id": 12.0}', {"product_id": 12}),
    ('{"product_id": 1.2E1}', {"product_id": 12}),
    ('{"product_id": 12.5}', {"product_id": None}),
    ('{"user_id": 3000000000}', {"user_id": 3000000000}),
    ('{"user_id": "512000119"}', {"user_id": 512000119}),
    ('{"user_id": "x"}', {"user_id": None}),
    ('{"category_code": "furniture"}',
     {"category_code": "furniture", "category_level1": "furniture"}),
    ('{"category_code": "toys."}',
     {"category_code": "toys.", "category_level1": "toys", "category_level2": ""}),
    ('{"brand": "m\\u00fcller", "Brand": "other"}', {"brand": "müller"}),
    ('{"event_time": "2024-06-01 01:54:18", "event_type": "vi', {}),
    ('{"price": 5}xyz', {}),
    ('{"price": 5},', {}),
    (' {"price": 5}\n', {"price": 5.0}),
]


def test_awkward_payloads(spark):
    rows = [(i, i, bytearray(p.encode("utf-8"))) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    got = {r["partition"]: r.asDict() for r in message_events(df).collect()}
    for i, (payload, expected) in enumerate(PAYLOADS):
        row = got[i]
        for name in ref.FIELDS + ["category_level1", "category_level2", "event_weekday"]:
            assert row[name] == expected.get(name), (payload, name, row[name])


def test_decode_keeps_number_text_and_nan(spark):
    df = spark.createDataFrame(
        [(0, 0, bytearray(b'{"price": NaN, "product_id": 93985261.0}'))],
        "partition int, offset long, value binary",
    )
    row = messages.decode_messages(df).collect()[0]
    assert row["price"] == "NaN"
    assert float(row["product_id"]) == 93985261.0


def _python_events(spark, folder):
    pdf = wire_messages(spark, data_dir(folder)).select("partition", "offset", "value").toPandas()
    out = []
    for p, o, v in zip(pdf["partition"], pdf["offset"], pdf["value"]):
        e = ref.enrich(ref.decode(bytes(v)))
        out.append({"partition": p, "offset": o, **e})
    return pd.DataFrame(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enrich_matches_python(spark, folder):
    got = spark_rows(messages.message_enrich(spark, data_dir(folder)))
    want = _python_events(spark, folder)[list(got.columns)]
    frames_equal(got.astype(object), want.astype(object))


@pytest.mark.parametrize("mode", ["replace", "add"])
def test_minute_upsert_matches_python(spark, mode):
    folder = "odd"
    events = _python_events(spark, folder)
    totals: dict = {}
    for r in events.itertuples():
        if r.event_type != "purchase" or pd.isna(r.event_time):
            continue
        m = pd.Timestamp(r.event_time).floor("min")
        price = None if pd.isna(r.price) else Decimal(str(r.price))
        cur = totals.get(m)
        totals[m] = price if cur is None else (cur if price is None else cur + price)
    stored = minute_sales(spark, data_dir(folder)).toPandas()
    merged = {pd.Timestamp(m): (None if pd.isna(s) else s) for m, s in zip(stored.minute, stored.total_sales)}
    for m, t in totals.items():
        t = None if t is None else float(t)
        if mode == "replace" or m not in merged:
            merged[m] = t if mode == "replace" or t is not None else merged.get(m)
        else:
            s = merged[m]
            merged[m] = None if s is None and t is None else (s or 0.0) + (t or 0.0)
    want = pd.DataFrame({"minute": list(merged), "total_sales": list(merged.values())})
    fn = messages.sales_minute_upsert if mode == "replace" else messages.sales_minute_upsert_add
    frames_equal(spark_rows(fn(spark, data_dir(folder))), want, rel=1e-9)


@pytest.mark.parametrize("name,sql", [
    ("prediction_count", messages.PREDICTION_COUNT_SQL),
    ("prediction_log_tail", messages.PREDICTION_LOG_TAIL_SQL),
    ("prediction_gauge", messages.PREDICTION_GAUGE_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prediction_panels(spark, folder, name, sql):
    path = data_dir(folder)
    got = spark_rows(getattr(messages, name)(spark, path))
    want = duck(path).execute(sql).fetchdf()
    frames_equal(got, want)


def test_cart_candidates_order(spark):
    got = messages.cart_candidates(spark, data_dir("odd")).collect()
    assert len(got) == 100
    keys = [(r.event_time is None, r.event_time or dt.datetime.min, r.partition, r.offset) for r in got]
    assert keys == sorted(keys)


def _same_number(text, value):
    if value is None:
        return text is None
    if isinstance(value, str):
        return text == value
    if isinstance(value, bool):
        return False
    return text is not None and Decimal(text) == Decimal(str(value))


def test_decode_matches_python(spark):
    pdf = wire_messages(spark, data_dir("odd")).select("partition", "offset", "value").toPandas()
    want = {(p, o): ref.decode(bytes(v)) for p, o, v in zip(pdf["partition"], pdf["offset"], pdf["value"])}
    got = messages.message_decode(spark, data_dir("odd")).collect()
    assert len(got) == len(want)
    numeric = {"product_id", "price", "user_id"}
    for r in got:
        w = want[(r.partition, r.offset)]
        for f in ref.FIELDS:
            if f in numeric:
                v = w[f]
                if (isinstance(v, Decimal) and v.is_nan()) or (isinstance(v, float) and v != v):
                    assert r[f] == "NaN", (r.partition, r.offset, f)
                else:
                    assert _same_number(r[f], w[f]), (r.partition, r.offset, f, r[f], w[f])
            else:
                assert r[f] == w[f], (r.partition, r.offset, f, r[f], w[f])


def test_cart_candidates_match_python(spark):
    ev = _python_events(spark, "odd")
    carts = ev[ev.event_type == "cart"].copy()
    carts["_null"] = carts.event_time.isna()
    carts = carts.sort_values(["_null", "event_time", "partition", "offset"]).head(100)
    got = messages.cart_candidates(spark, data_dir("odd")).collect()
    assert [(r.partition, r.offset) for r in got] == list(zip(carts.partition, carts.offset))
