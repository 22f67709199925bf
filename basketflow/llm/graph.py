"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.session import reliable_checkpoint


def _to_smallest(neighbours: DataFrame, keep_self: bool) -> DataFrame:
    """Links the neighbours of every node ``a`` to the smallest node around it."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = neighbours.join(least, "a")
    out = linked.filter(F.col("b") > F.col("a")) if not keep_self else linked
    out = out.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (out.unionByName(least.select("a", F.col("least").alias("b"))) if keep_self else out).filter("a <> b")


def components(links: DataFrame) -> DataFrame:
    """The component of every node of the bigint links ``a, b``: ``node, component``.

    A component is named by its smallest node. Each round links every node's larger
    neighbours, then its smaller ones, to the smallest node around it, until all components
    are stars; the number of rounds grows with the logarithm of the longest path. A node
    with very many links is aggregated before the shuffle, and its join can be split.
    """
    edges, seen = links.select("a", "b").filter("a <> b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        larger = _to_smallest(both, keep_self=False)
        edges = reliable_checkpoint(_to_smallest(larger, keep_self=True).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = now
