"""Recommend products for each customer's next purchase.

This is a mixture model. Each category is weighted by the customer's past purchases in it, and the
shop-wide distribution by a pseudo-count of ``prior_weight``. Within each component, a product's
probability is its share of the buyers. New customers therefore get the overall best sellers, and repeat
customers get the best sellers in the categories they buy from.

Within a scope (one category or the whole shop, stored as ``shelf``), all customers share one product ranking.
A customer's top ``n`` therefore lie within the top ``n + purchases`` of each scope, where ``purchases`` counts
the products they have bought in it. Scoring only these candidates gives the same result as a full cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import BROADCAST_ROWS, lookup
from tillhouse.operators.ordering import with_preceding_totals
from tillhouse.operators.sales import exclude_cancelled
from tillhouse.workspace import checkpoint, materialize, repartition_by_size

_GLOBAL_SCOPE = "shop"
_RANKS_PER_BLOCK = 1_000
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    n: int = 5,
    prior_weight: float = 5.0,
) -> DataFrame:
    """For each customer with an order, recommend the top ``n`` in-stock products that they have not purchased.

    Returns ``customer_id``, ``offer_rank``, ``product_id`` and ``score``, the probability that their next
    purchase is that product. Cancelled orders do not count as purchases.
    """
    purchases = checkpoint(_get_distinct_purchases(orders, items, products))
    purchase_counts = checkpoint(
        purchases.select("customer_id", _explode_scopes(), F.lit(1).alias("purchases"))
        .union(orders.select("customer_id", F.lit(_GLOBAL_SCOPE), F.lit(0)))
        .groupBy("customer_id", "shelf")
        .agg(F.sum("purchases").alias("purchases"))
    )
    is_category = F.col("shelf") != _GLOBAL_SCOPE
    weight = F.when(is_category, F.col("purchases")).otherwise(
        0
    ) + prior_weight * F.col("shelf_share")
    candidates = generate_candidates(
        purchase_counts, materialize(_rank_products_by_scope(products, purchases)), n
    )
    num_candidates = _count_candidates(purchase_counts, n)
    unpurchased = (
        repartition_by_size(
            candidates.select(
                *_CUSTOMER_PRODUCT_KEYS,
                "block",
                (weight * F.col("share")).alias("appeal"),
            ),
            num_candidates,
            *_CUSTOMER_PRODUCT_KEYS,
        )
        .join(
            repartition_by_size(
                purchases.select(_CUSTOMER_PRODUCT_KEYS),
                num_candidates,
                *_CUSTOMER_PRODUCT_KEYS,
            ),
            _CUSTOMER_PRODUCT_KEYS,
            "left_anti",
        )
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("appeal").alias("appeal"), F.max("block").alias("block"))
    )
    top_per_block = _best(
        repartition_by_size(unpurchased, num_candidates, "customer_id", "block"),
        n,
        "customer_id",
        "block",
    )
    recommendations = _best(top_per_block, n, "customer_id")
    score = (F.col("appeal") / (F.col("purchases") + prior_weight)).alias("score")
    return recommendations.join(
        purchase_counts.filter(~is_category), "customer_id"
    ).select("customer_id", "offer_rank", "product_id", score)


def generate_candidates(
    purchase_counts: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Pair each customer with the top-ranked products in their scopes, always including the shop-wide top ``n``.

    The head of each ranking joins to nearly every customer, so it is broadcast. Only customers with enough
    purchases to need lower ranks are shuffled to join the tail. Both inputs are read several times.
    """
    head_size = min(
        _RANKS_PER_BLOCK, BROADCAST_ROWS // max(rankings.filter("place = 0").count(), 1)
    )
    num_candidates = _count_candidates(purchase_counts, n)
    in_head = F.col("place") < head_size
    join_keys = ["place", "shelf"]
    head_ranks = _explode_candidate_ranks(purchase_counts, n, num_candidates).filter(
        in_head
    )
    tail_ranks = _explode_candidate_ranks(
        purchase_counts.filter(F.col("purchases") + n > head_size), n, num_candidates
    ).filter(~in_head)
    return head_ranks.join(F.broadcast(rankings.filter(in_head)), join_keys).union(
        lookup(tail_ranks, rankings.filter(~in_head), join_keys)
    )


def _get_distinct_purchases(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct products purchased by each customer, with their ``category``."""
    num_rows = orders.count() + items.count()
    pairs = repartition_by_size(items, num_rows, "order_id").join(
        repartition_by_size(exclude_cancelled(orders), num_rows, "order_id"), "order_id"
    )
    distinct_pairs = repartition_by_size(
        pairs.select(_CUSTOMER_PRODUCT_KEYS), num_rows, *_CUSTOMER_PRODUCT_KEYS
    ).distinct()
    return repartition_by_size(
        distinct_pairs.join(products.select("product_id", "category"), "product_id"),
        num_rows,
        *_CUSTOMER_PRODUCT_KEYS,
    )


def _count_candidates(purchase_counts: DataFrame, n: int) -> int:
    return purchase_counts.agg(F.sum(F.col("purchases") + n)).first()[0] or 0


def _best(candidates: DataFrame, n: int, *keys: str) -> DataFrame:
    """Return the top ``n`` candidates per group by ``appeal``, with their rank as ``offer_rank``."""
    window = Window.partitionBy(*keys).orderBy(F.desc("appeal"), "product_id")
    return candidates.withColumn("offer_rank", F.row_number().over(window)).filter(
        F.col("offer_rank") <= n
    )


def _explode_scopes() -> Column:
    """Generate one row for each of a product's two scopes: the whole shop and its category."""
    return F.explode(
        F.array(F.lit(_GLOBAL_SCOPE), F.concat(F.lit("category "), "category"))
    ).alias("shelf")


def _rank_products_by_scope(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank in-stock products per scope, with a zero-based ``place``, buyer ``share`` and the scope's overall share."""
    popularity = checkpoint(
        products.join(purchases.groupBy("product_id").count(), "product_id", "left")
        .select(
            "product_id",
            "stock_qty",
            _explode_scopes(),
            F.zeroifnull("count").alias("buyers"),
        )
        .withColumn("obscurity", -F.col("buyers"))
    )
    total_purchases = max(purchases.count(), 1)
    scope_totals = popularity.groupBy("shelf").agg(
        F.expr("greatest(sum(buyers), 1) AS shelf_buyers")
    )
    ranked = with_preceding_totals(
        popularity.filter("stock_qty > 0"),
        ["shelf"],
        ["obscurity", "product_id"],
        {"place": F.lit(1)},
    )
    return lookup(ranked, scope_totals, "shelf").selectExpr(
        "shelf",
        "place",
        "product_id",
        "buyers / shelf_buyers AS share",
        f"shelf_buyers / {total_purchases} AS shelf_share",
    )


def _explode_candidate_ranks(
    purchase_counts: DataFrame, n: int, num_candidates: int
) -> DataFrame:
    """Generate one row per candidate rank (``place``). Blocks spread heavy buyers across tasks to limit skew."""
    max_rank = f"purchases + {n - 1}"
    blocks = purchase_counts.selectExpr(
        "*", f"explode(sequence(0, {max_rank}, {_RANKS_PER_BLOCK})) AS block"
    )
    ranks_expr = f"explode(sequence(block, least(block + {_RANKS_PER_BLOCK - 1}, {max_rank}))) AS place"
    return repartition_by_size(
        blocks, num_candidates, "customer_id", "shelf", "block"
    ).selectExpr("*", ranks_expr)
