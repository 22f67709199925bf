"""Mixing document sources to target weights without sorting the documents.

Every document has a fixed hash, and a source takes the documents below a threshold of its
own. The threshold comes from histograms: words summed per source and hash bucket show in
which bucket a source reaches its budget, and only that boundary bucket is split further.
After a few levels the boundary is a single hash value. Raising a budget only raises the
threshold, so a larger mix contains the smaller one, and reruns choose the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.words import word_count
from basketflow.session import reliable_checkpoint
from basketflow.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
_BITS, _LEVELS = 12, 4


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target``, the words to take from each source, to ``source, source_size``.

    The budget is ``share`` times all words and is split by weight; weights repeat over the
    sources in code point order, NULL last. No source gives more than ``most`` times its
    size: the excess is shared among the others by weight until none is above. In order of
    size per weight, a source is capped when the level reached by capping all before it is
    at least its own limit, so one pass over the sources (a row each) settles every target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    all_sources = Window.partitionBy()
    return (
        totals.withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("limit", F.col("cap") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(all_sources) * F.lit(float(share)) - F.sum("cap").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap"))
        .withColumn("level", F.col("rest") / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(F.col("level") < F.col("limit"), F.col("level"))).over(all_sources))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))
    )


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``copies`` of every document, plus one of those up to ``cut``."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = targets.withColumn("copies", copies).select(
        "source", "source_size", "target", "copies", F.lit(0).cast("bigint").alias("cut"),
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"),
    )
    for level in range(1, _LEVELS + 1):
        left = _BITS * (_LEVELS - level)
        bucket = F.shiftright("key", left)
        boundary = sizes if level == 1 else _with_source(sizes, cuts.select("source", "cut")).filter(
            F.shiftright("key", left + _BITS) == F.col("cut")
        )
        histogram = boundary.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("n"))
        below = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        sums = _with_source(
            histogram.withColumn("below", F.coalesce(F.sum("n").over(below), F.lit(0))), cuts.drop("cut", "n")
        )
        reached = sums.filter(F.col("below") <= F.col("budget")).groupBy("source").agg(
            F.max_by(F.struct("bucket", "below", "n", "source_size", "target", "copies", "budget"), "bucket").alias("b")
        )
        cuts = reached.select(
            "source", "b.source_size", "b.target", "b.copies", F.col("b.bucket").alias("cut"),
            (F.col("b.budget") - F.col("b.below")).alias("budget"), F.col("b.n").alias("n"),
        )
    nearer = 2 * F.col("budget") >= F.col("n")
    return cuts.withColumn("cut", F.when(nearer, F.col("cut")).otherwise(F.col("cut") - 1)).drop("budget", "n")


def _with_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Joins on source, where NULL is a source like any other."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often each document enters the mix.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns per input
    row ``doc_id, source, size`` (words), ``source_size``, ``target`` (words wanted of the
    source), ``copies`` and ``taken`` (``copies * size``).

    Documents enter whole, so a source misses its target by at most half its boundary
    document. A NULL text has size 0. A NULL source is a source of its own. Fully repeated
    rows enter together. An empty table gives no rows.
    """
    sizes = reliable_checkpoint(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _BITS * _LEVELS).alias("key"),
    ))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = _thresholds(sizes, source_targets(totals, weights, share, most))
    copies = F.least(F.col("copies") + (F.col("key") <= F.col("cut")).cast("bigint"), F.lit(int(most)).cast("bigint"))
    return _with_source(sizes, cuts).withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that make up a mix of 1.5 times all words, sources weighted 5, 2, 1."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
