"""Clickstream analytics for an online shop, built on Spark.

The package decodes and enriches view, cart and purchase events from export files or a
message topic, maintains sales totals and per-user counters, answers the dashboard's
conversion, revenue, brand, category and price-trend questions, and trains and applies a
cart-to-purchase classifier. Batch and streaming jobs share one set of DataFrame
definitions.

Layout:

- ``functions``: column expressions (category levels, tolerant casts, price tiers).
- ``sources``: table readers, the CSV export scan, message decoding, folder topics, sinks.
- ``operators``: DataFrame -> DataFrame building blocks (reports, features, backfill,
  ordering helpers, the model).
- ``streaming``: Structured Streaming jobs with idempotent, checkpointed sinks.
- ``plans``: named jobs that take ``(spark, data_dir)`` and return a DataFrame.
"""

__version__ = "0.1.0"
