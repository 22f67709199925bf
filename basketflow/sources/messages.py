"""Decoding and enrichment of event messages; one definition for batch and stream.

``decode_messages`` turns the binary JSON payload into the nine wire fields as text and
``enrich_events`` types them. Both are plain projections, so they run unchanged on a
streaming DataFrame and keep Spark's partitioning (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions import (
    category_level,
    parse_event_time,
    parse_price,
    parse_whole_number,
    strip_nonfinite_quotes,
    weekday,
)
from basketflow.schema import WIRE_FIELDS, WIRE_SCHEMA

ID_COLUMNS = ["partition", "offset"]


def decode_messages(messages: DataFrame, keep: list[str] | None = None, readable: str | None = None) -> DataFrame:
    """The nine wire fields of each message value as text.

    ``readable`` names a column to add that tells whether the value is one JSON object.

    A value that is not one JSON object gives all-NULL fields and the row stays. Numbers
    keep their numeric text; a bare NaN token gives 'NaN'. Member names match exactly.
    """
    keep = ID_COLUMNS if keep is None else keep
    text = F.col("value").cast("string")
    # Spark's parser stops after the first object. Inside an array it must read to the end,
    # so trailing text or a second object shows.
    body = F.btrim(text, F.lit(" \t\r\n"))
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(WIRE_SCHEMA), {"allowSingleQuotes": "false"})
    data = F.when(body.startswith("{"), F.transform(F.array(listed), lambda x: F.when(F.size(x) == 1, x[0]))[0])
    return messages.select(*keep, data.alias("_m")).select(
        *keep,
        *([F.col("_m").isNotNull().alias(readable)] if readable else []),
        *[strip_nonfinite_quotes(F.col(f"_m.{name}")).alias(name) for name in WIRE_FIELDS],
    )


def enrich_events(decoded: DataFrame) -> DataFrame:
    """Typed events with two category levels and weekday; bad values become NULL."""
    ts = parse_event_time("event_time")
    rest = [c for c in decoded.columns if c not in WIRE_FIELDS]
    return decoded.select(
        *rest,
        "event_id",
        ts.alias("event_time"),
        "event_type",
        parse_whole_number("product_id", "int").alias("product_id"),
        "category_code",
        "brand",
        parse_price("price").alias("price"),
        parse_whole_number("user_id", "bigint").alias("user_id"),
        "user_session",
        category_level("category_code", 1).alias("category_level1"),
        category_level("category_code", 2).alias("category_level2"),
        weekday(ts).alias("event_weekday"),
    )


def message_events(messages: DataFrame, keep: list[str] | None = None, readable: str | None = None) -> DataFrame:
    """Decode and enrich in one step."""
    return enrich_events(decode_messages(messages, keep, readable))
