"""Streams equal their batch definitions, survive restarts and replays, and keep late data."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from collections import defaultdict

import pytest

from basketflow.operators import model as mdl
from basketflow.operators.reports import activity_counters, sales_per_minute, user_cart_counts
from basketflow.plans import messages, training
from basketflow.schema import MESSAGE_SCHEMA
from basketflow.sources.messages import message_events
from basketflow.sources.tables import wire_messages
from basketflow.streaming.tables import FILE_MANAGER, PLAIN_FILES, query_settings
from tests.conftest import data_dir, frames_equal, spark_rows


def _same(a, b):
    frames_equal(spark_rows(a), spark_rows(b.select(*a.columns)))


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _topic_events(spark, folder):
    return message_events(wire_messages(spark, data_dir(folder)))


def _forget_commit(checkpoint: str, batch: int) -> None:
    """Remove a batch's commit marker so the batch runs again on restart."""
    for name in (str(batch), f".{batch}.crc"):
        p = f"{checkpoint}/commits/{name}"
        if os.path.exists(p):
            os.remove(p)


def _commits(checkpoint: str) -> list[int]:
    return sorted(int(c) for c in os.listdir(f"{checkpoint}/commits") if c.isdigit())


def _quick_model(spark, folder, rounds=3):
    return training.fit_purchase_model(training._events(spark, data_dir(folder)), mdl.TreeParams(rounds=rounds))[0]


def _message(offset: int, at: str, kind: str, **fields) -> tuple:
    """A made-up message of 4 January 2024, in the columns of a topic."""
    value = {"event_time": f"2024-01-04 {at}", "event_type": kind, "event_id": f"e{offset}", "user_session": "s", "user_id": 1, **fields}
    return (None, bytearray(json.dumps(value).encode()), "shop-activity", 0, offset, dt.datetime(2024, 1, 4, 12, 0, offset), 0)


def _write_topic(spark, folder: str, batches: list[list[tuple]], first: int = 0) -> None:
    """One topic file, and so one micro-batch, for each list of messages."""
    os.makedirs(f"{folder}/topic", exist_ok=True)
    for i, rows in enumerate(batches, first):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i}")
        f = [x for x in os.listdir(f"{folder}/b{i}") if x.endswith(".parquet")][0]
        os.rename(f"{folder}/b{i}/{f}", f"{folder}/topic/batch-{i}.parquet")
        os.utime(f"{folder}/topic/batch-{i}.parquet", (1_000_000 + i, 1_000_000 + i))


def _late_purchases():
    """Four batches of purchases; the last one arrives late, one price has 31 digits."""
    batches = [[("10:00:10", 10.0)], [("10:00:50", 5.0), ("10:30:00", 1e30)], [("10:31:00", 2.0)], [("10:00:20", 7.0)]]
    offsets = iter(range(99))
    return [[_message(next(offsets), at, "purchase", price=price) for at, price in rows] for rows in batches]


def _by_minute(rows) -> dict:
    return {r.minute.strftime("%H:%M"): r.total_sales for r in rows.collect()}


def _plain_abandoned(rows) -> set:
    """Abandoned sessions by a loop over all events."""
    sessions, newest = defaultdict(list), max(r.event_time for r in rows if r.event_time)
    for r in rows:
        sessions[r.user_session].append(r)
    out = set()
    for name, events in sessions.items():
        carts = [r for r in events if r.event_type == "cart" and r.event_time]
        if name is None or not carts or any(r.event_type == "purchase" for r in events):
            continue
        last = max(carts, key=lambda r: (r.event_time, r.partition, r.offset))
        if last.event_time <= newest - dt.timedelta(minutes=30):
            products = {r.product_id for r in carts} - {None}
            out.add((name, last.partition, last.offset, last.event_time, last.user_id, last.product_id, last.price, len(products)))
    return out


def test_only_checkpoints_on_a_mounted_folder_are_plain_files(spark, tmp_path):
    before = spark.conf.get(FILE_MANAGER, None)
    for checkpoint, want in ((str(tmp_path), PLAIN_FILES), ("hdfs://127.0.0.1:1/checkpoint", before)):
        with query_settings(spark, checkpoint):
            assert spark.conf.get(FILE_MANAGER, None) == want
        assert spark.conf.get(FILE_MANAGER, None) == before
