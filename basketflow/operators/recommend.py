"""Products that are bought by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.reports import purchases
from basketflow.session import reliable_checkpoint

BLOCK_PRODUCTS = 500


def common_buyers(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """How many users bought both of two products, for every pair with at least one.

    ``baskets`` has distinct rows ``user_id, product_id``. Returns ``product_id <
    other_product_id`` and ``common_buyers``. A user with k products brings k * k / 2 pairs.
    Users with more than ``block_products`` have their products dealt into blocks, and every pair
    of blocks is joined on its own, so that many tasks share such a user's pairs. The pairs are
    counted where they are made, before anything is shuffled.
    """
    large = baskets.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("_blocks")).filter("_blocks > 1")
    dealt = baskets.join(large, "user_id", "left").select(
        "user_id", "product_id", F.coalesce("_blocks", F.lit(1)).alias("_blocks"),
    ).withColumn("_own", F.pmod(F.xxhash64("product_id"), "_blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = dealt.select("user_id", "product_id", F.col("_own").alias("_i"), every.alias("_j"))
    right = dealt.select("user_id", F.col("product_id").alias("other_product_id"), every.alias("_i"), F.col("_own").alias("_j"))
    return (
        left.join(right, ["user_id", "_i", "_j"])
        .filter("product_id < other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("common_buyers"))
    )


def also_bought(events: DataFrame, k: int = 10, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product, the ``k`` others that share the most buyers with it.

    A buyer counts once, however often they bought. Ties go to the smaller product id;
    ``share`` is the part of the product's buyers who also bought the other. Products without
    a common buyer have no row, and purchases without a user or product count for none.
    """
    baskets = reliable_checkpoint(purchases(events).select("user_id", "product_id").dropna().distinct())
    buyers = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_buyers"))
    pairs = common_buyers(baskets, block_products)
    both_ways = pairs.select("common_buyers", F.inline(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")),
    )))
    order = Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "other_product_id")
    # Spark cuts to the first k of each product before the shuffle too, so a popular product stays small.
    top = both_ways.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.join(buyers, "product_id").select(
        "product_id", "rank", "other_product_id", "common_buyers", (F.col("common_buyers") / F.col("_buyers")).alias("share")
    )
