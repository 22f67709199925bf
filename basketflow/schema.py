"""Schemas of the wire format, the fact table and the derived tables."""

from pyspark.sql import types as T

# Fields of one event message, all read as text before typing.
WIRE_FIELDS = [
    "event_id",
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in WIRE_FIELDS])

# A captured message topic: the columns a Kafka source delivers.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The eight event columns of the historical export, by name.
EXPORT_EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# Typed event columns shared by the fact table, batch enrichment and streams.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
    "category_level1",
    "category_level2",
    "event_weekday",
]

MINUTE_SALES_SCHEMA = T.StructType(
    [
        T.StructField("minute", T.TimestampType(), False),
        T.StructField("total_sales", T.DoubleType()),
    ]
)
