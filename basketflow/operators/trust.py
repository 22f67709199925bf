"""Which messages of a topic can be relied on: every event once, unusable messages set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.schema import EVENT_COLUMNS
from basketflow.sources.messages import message_events

LATE_SECONDS = 300
APPENDED = ["timestamp", "partition", "offset"]


def _has_id() -> Column:
    return F.coalesce(F.col("event_id") != "", F.lit(False))


def screened_messages(messages: DataFrame) -> DataFrame:
    """Typed events of all messages with the ``reason`` why one is unusable, NULL if it is usable,
    and then its raw ``value``."""
    events = message_events(messages, keep=[*APPENDED, "value"], readable="_readable")
    reason = (
        F.when(~F.col("_readable"), "not one JSON object")
        .when(~_has_id(), "no event id")
        .when(F.col("event_time").isNull(), "no event time")
    )
    return events.withColumn("reason", reason).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).drop("_readable")


def first_messages(screened: DataFrame) -> DataFrame:
    """One row per event id: the usable message that was appended first.

    A minimum over a struct combines the copies of an event before they are shuffled. The
    position comes first in it and is unique, so the other columns decide nothing.
    """
    first = F.min(F.struct(*APPENDED, *EVENT_COLUMNS)).alias("_m")
    rows = screened.filter("reason IS NULL").groupBy("event_id").agg(first)
    return rows.select("event_id", *[f"_m.{c}" for c in [*APPENDED[1:], *EVENT_COLUMNS]])


def topic_quality(messages: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per UTC day on which messages were appended: all, broken, undated, sent again and late ones,
    and the delay that 95% of them did not exceed.

    A message is sent again if its event id was appended before, on any day. Those are a day's
    messages with an id less the ids that first appeared on it, so no event's messages need to
    meet in one task. Delays are counted per value first, and one day's values are then ranked.
    """
    day = F.to_date("timestamp").alias("day")
    delay = F.col("timestamp").cast("double") - F.col("event_time").cast("double")
    events = message_events(messages, keep=APPENDED, readable="_readable").withColumns({"_delay": delay, "_id": _has_id()})
    counts = events.groupBy(day).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("_readable")).alias("broken"),
        F.count_if(F.col("_readable") & F.col("event_time").isNull()).alias("undated"),
        F.count_if("_id").alias("_ids"),
        F.count_if(F.col("_delay") > late_seconds).alias("late"),
    )
    first = events.filter("_id").groupBy("event_id").agg(F.min("timestamp").alias("timestamp")).groupBy(day).agg(F.count(F.lit(1)).alias("_first"))
    values = events.filter("_delay IS NOT NULL").groupBy(day, "_delay").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("day").orderBy("_delay")
    reached = values.select(
        "day", "_delay", F.sum("_n").over(upto).alias("_upto"), F.sum("_n").over(Window.partitionBy("day")).alias("_all")
    ).filter("100 * _upto >= 95 * _all")
    p95 = reached.groupBy("day").agg(F.min("_delay").alias("delay_p95"))
    return counts.join(first, "day", "left").join(p95, "day", "left").select(
        "day", "messages", "broken", "undated", (F.col("_ids") - F.coalesce("_first", F.lit(0))).alias("copies"), "late", "delay_p95"
    )
