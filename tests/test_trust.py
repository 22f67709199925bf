"""The trusted event table and the topic's health report, against plain loops."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketflow.plans import messages
from basketflow.schema import EVENT_COLUMNS, MESSAGE_SCHEMA
from basketflow.session import run_folder
from basketflow.sources.messages import message_events
from basketflow.sources.tables import wire_messages
from tests.conftest import data_dir

T0 = dt.datetime(2024, 6, 1, 23, 59)


def _made_up(spark):
    """Messages with made-up contents: copies that arrive out of order, and unusable ones."""
    event = lambda i, at="2024-06-01 23:58:00", **x: json.dumps({"event_id": i, "event_time": at, **x})
    rows = [
        (2, 7, 0, event("a", brand="late copy")), (1, 9, 0, event("a", brand="later partition")), (1, 3, 0, event("a", brand="first")),
        (0, 1, 5, event("a", brand="copy")), (0, 2, 0, event("A")), (0, 3, 90, event("")), (0, 4, 90, event(None)), (0, 5, 90, "{bad"),
        (0, 6, 90, event("b", "junk")), (0, 7, 90, event("b", "2024-06-01 23:50:00")), (0, 8, 90, "{}"),
    ]
    return spark.createDataFrame([(None, bytearray(v.encode()), "t", p, o, T0 + dt.timedelta(seconds=s), 0) for p, o, s, v in rows], MESSAGE_SCHEMA)


def test_first_usable_message_of_each_event_stays(spark):
    folder = run_folder(spark, "test_trusted")
    messages.build_trusted_events(_made_up(spark).repartition(3), folder)
    kept = spark.read.parquet(f"{folder}/trusted_events").collect()
    assert {r.event_id: (r.partition, r.offset, r.brand) for r in kept} == {"a": (1, 3, "first"), "A": (0, 2, None), "b": (0, 7, None)}
    aside = {r.offset: (r.reason, bytes(r.value)[:4]) for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert {k: v[0] for k, v in aside.items()} == {
        3: "no event id", 4: "no event id", 5: "not one JSON object", 6: "no event time", 8: "no event id"}
    assert aside[5][1] == b"{bad"
    assert spark.read.parquet(f"{folder}/report").first().asDict() == {"messages": 11, "kept": 3, "copies": 3, "set_aside": 5}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trusted_events_equal_a_plain_loop(spark, folder):
    rows = message_events(wire_messages(spark, data_dir(folder)), keep=["timestamp", "partition", "offset"]).collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.event_id and r.event_time:
            first.setdefault(r.event_id, (r.event_id, r.partition, r.offset, *[r[c] for c in EVENT_COLUMNS]))
    got = messages.trusted_events_build(spark, data_dir(folder)).collect()
    assert len(got) == len(first) and set(map(tuple, got)) == set(first.values())


def _plain_report(rows) -> dict:
    days, seen = defaultdict(Counter), set()
    delays = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        day = days[r.timestamp.date()]
        day["messages"] += 1
        day["broken"] += not r.readable
        day["undated"] += r.readable and r.event_time is None
        day["copies"] += bool(r.event_id) and r.event_id in seen
        seen.add(r.event_id)
        if r.event_time:
            delays[r.timestamp.date()].append((r.timestamp - r.event_time).total_seconds())
            day["late"] += delays[r.timestamp.date()][-1] > 300
    p95 = {d: sorted(x)[math.ceil(len(x) * 95 / 100) - 1] for d, x in delays.items()}
    return {d: (c["messages"], c["broken"], c["undated"], c["copies"], c["late"], p95.get(d)) for d, c in days.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", None])
def test_topic_quality_equals_a_plain_loop(spark, folder):
    table = wire_messages(spark, data_dir(folder)) if folder else _made_up(spark)
    rows = message_events(table, keep=["timestamp", "partition", "offset"], readable="readable").collect()
    got = messages.trust.topic_quality(table).collect()
    want = _plain_report(rows)
    assert {r.day: tuple(r)[1:6] for r in got} == {d: v[:5] for d, v in want.items()}
    assert {r.day: r.delay_p95 for r in got} == pytest.approx({d: v[5] for d, v in want.items()}, abs=1e-5)


def test_copies_add_up(spark):
    path = data_dir("sf0.001")
    with_id = message_events(wire_messages(spark, path)).filter("event_id <> ''")
    total = messages.topic_quality_report(spark, path).agg(F.sum("copies")).first()[0]
    assert total == with_id.count() - with_id.select("event_id").distinct().count() > 0
