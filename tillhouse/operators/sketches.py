"""Single-pass approximations with guaranteed error bounds. Only bounded-size sketches are shuffled, never rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_order_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles of order amounts per status.

    Each ``amount`` is an observed value whose rank is off by at most ``rank_error * order_count``.
    """
    # Give the sketch half the error budget, leaving a margin for merging sketches across many tasks.
    amounts = F.percentile_approx(
        "total_amount", [pct / 100 for pct in percentiles], math.ceil(2 / rank_error)
    )
    status_summary = orders.groupBy("status").agg(
        F.count("*").alias("order_count"),
        F.lit(list(percentiles)).alias("quantile_pct"),
        amounts.alias("amount"),
    )
    quantiles = status_summary.select(
        "status", "order_count", F.inline(F.arrays_zip("quantile_pct", "amount"))
    )
    return quantiles.select("status", "quantile_pct", "order_count", "amount")


def approx_best_sellers(
    items: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products that account for at least ``min_share`` of all items, using a frequent-items sketch.

    There are no false negatives, and no product below ``min_share - error`` is returned. Each estimated
    count is off by at most ``error * total_items``.
    """
    # A sketch tracking m products has a count error below 4 / m of all items; size it for half the error budget.
    capacity = math.ceil(8 / error)
    threshold = min_share - error / 2
    sketch = items.selectExpr(
        f"approx_top_k(product_id, {math.ceil(1 / (min_share - error))}, {capacity}) AS leaders",
        "count(*) AS total_items",
    )
    top_products = sketch.select(
        F.inline("leaders").alias("product_id", "item_estimate"), "total_items"
    )
    return top_products.filter(
        F.col("item_estimate") >= threshold * F.col("total_items")
    )
