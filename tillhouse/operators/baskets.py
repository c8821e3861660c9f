"""Frequent itemset mining over orders with level-wise Apriori (Agrawal and Srikant, 1994).

A candidate itemset is counted only if both of its parent itemsets are globally frequent, so the cost
scales with the output size. Counts are partially aggregated within each task, so popular products do not
cause skew. MLlib's FP-growth instead shuffles all of a product's baskets to one task, and overflows the
stack on an order with a few thousand products.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.workspace import materialize


def products_bought_together(
    items: DataFrame, min_baskets: int = 5, min_support: float = 0.0005
) -> DataFrame:
    """Return itemsets of two or more products found in at least ``min_baskets`` and ``min_support`` of all baskets.

    A basket is the set of distinct products in an order. Infrequent products cannot be in a frequent itemset
    and are pruned first. This bounds the basket size by the number of frequent products, which is at most the
    mean basket size divided by ``min_support``.
    """
    baskets = materialize(items.select("order_id", "product_id").distinct())
    min_count = max(
        min_baskets,
        math.ceil(
            baskets.select("order_id").distinct().count() * Fraction(str(min_support))
        ),
    )

    # An itemset is a sorted prefix (``stem``) plus its ``last`` product. A row represents ``copies`` identical baskets.
    candidates = baskets.selectExpr(
        "order_id AS basket",
        "CAST(array() AS array<bigint>) AS stem",
        "product_id AS last",
        "1L AS copies",
    )
    levels = [_frequent_itemsets(candidates, min_count)]
    while not levels[-1].isEmpty():
        candidates = _extend_itemsets(
            candidates.join(levels[-1], ["stem", "last"], "left_semi")
        )
        levels.append(_frequent_itemsets(candidates, min_count))
    return (
        union_all(levels)
        .selectExpr(
            "CAST(array_append(stem, last) AS array<string>) AS products",
            "basket_count",
        )
        .selectExpr(
            "array_join(products, ',') AS product_ids",
            "size(products) AS set_size",
            "basket_count",
        )
        .filter("set_size > 1")
    )


def _frequent_itemsets(candidates: DataFrame, min_count: int) -> DataFrame:
    counts = candidates.groupBy("stem", "last").agg(
        F.sum("copies").alias("basket_count")
    )
    return materialize(counts.filter(F.col("basket_count") >= min_count))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidates from pairs of itemsets in a basket that share a prefix.

    Baskets with the same prefix and suffixes are merged into one weighted basket.
    """
    suffixes = itemsets.groupBy("basket", "stem", "copies").agg(
        F.sort_array(F.collect_list("last")).alias("lasts")
    )
    merged = (
        suffixes.filter("size(lasts) > 1")
        .groupBy("stem", "lasts")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        materialize(merged.withColumn("basket", F.monotonically_increasing_id()))
        .selectExpr("*", "posexplode(lasts) AS (place, lower)")
        .selectExpr(
            "basket", "array_append(stem, lower) AS stem", "copies", "lasts", "place"
        )
        .selectExpr(
            "basket",
            "stem",
            "explode(slice(lasts, place + 2, size(lasts))) AS last",
            "copies",
        )
    )
