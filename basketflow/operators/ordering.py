"""Order-dependent counts without funnelling a hot key or a whole table into one task.

A plain window ``partitionBy(session).orderBy(time)`` sends every row of a session to one
task; a session that holds a large share of all rows (a crawler) then decides the job's
run time and memory. The helpers here pre-aggregate first and split the order into
coarse buckets, so each window partition is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import reliable_checkpoint


def left_join_known(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """A left join on ``keys`` that does not gather the rows whose key is NULL.

    Such rows match nothing, yet a plain join sends them all to the task of the NULL key. Here
    a hash is part of the key: that of the key itself, or of the whole row if the key is NULL,
    which deals these rows out evenly. The keys must have equal types on both sides.
    """
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    own = F.when(known, F.xxhash64(*keys)).otherwise(F.xxhash64(*left.columns))
    return left.withColumn("_spread", own).join(right.withColumn("_spread", F.xxhash64(*keys)), [*keys, "_spread"], "left").drop("_spread")


def count_strictly_before(
    events: DataFrame,
    key: str,
    time_col: str,
    out: str = "before",
    bucket: str = "day",
    weight: str | None = None,
) -> DataFrame:
    """Per distinct ``(key, time_col)``: the number of rows with the same key and a
    strictly earlier time. Rows with equal times do not count each other. With ``weight``,
    a column of counts, each row stands for that many.

    All steps are distributed:

    1. count rows per (key, time) - combined map-side, so a hot key shrinks to at most
       one row per distinct timestamp;
    2. a running total within each (key, bucket), which bounds a window partition by the
       bucket width (86,400 seconds for a day) even for the hottest key;
    3. bucket totals from the same partitioning (no new shuffle of the per-time rows) and
       a running total over a key's buckets - a handful of rows per key;
    4. the two totals joined back on (key, bucket), shuffling only the small side.

    NULL keys and NULL times are left out; callers treat a missing match as 0.
    """
    per_time = (
        events.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, time_col)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
        .withColumn("_bucket", F.date_trunc(bucket, time_col))
    )
    earlier_times = Window.partitionBy(key, "_bucket").orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = per_time.withColumn("_in", F.coalesce(F.sum("_n").over(earlier_times), F.lit(0)))
    buckets = within.groupBy(key, "_bucket").agg(F.sum("_n").alias("_bn"))
    earlier_buckets = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = buckets.select(
        key, "_bucket", F.coalesce(F.sum("_bn").over(earlier_buckets), F.lit(0)).alias("_off")
    )
    return within.join(offsets, [key, "_bucket"]).select(
        key, time_col, (F.col("_off") + F.col("_in")).cast("bigint").alias(out)
    )


def running_total_before(
    df: DataFrame,
    order: list[str],
    value: str | Column,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows strictly before each row in the
    global order ``order`` (which must be a total order: end it with a unique key).

    The rows are range-partitioned on ``order``; each partition's total becomes an offset
    (one row per partition, a bounded broadcast) and a window inside each partition adds
    the local running total. No task ever holds more than one range partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value) if isinstance(value, str) else value
    # Each run of a range partitioning samples its own bounds, so offsets and rows must come
    # from one written copy.
    ranged = reliable_checkpoint(
        df.withColumn("_v", v)
        .repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    totals = ranged.groupBy("_part").agg(F.sum("_v").alias("_t"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum("_v").over(local), F.lit(0)))
    return (
        with_local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_local") + F.col("_off"))
        .drop("_v", "_part", "_local", "_off")
    )
