"""Sales and inventory analysis. Joins to orders and products exclude orphaned items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    ITEM_TOTAL_TYPE,
    REVENUE_TYPE,
    average_price,
    discount_value,
    gross_value,
    net_value,
    price_tier,
    total,
)
from tillhouse.functions.text import fold
from tillhouse.operators.frames import union_all
from tillhouse.schema import CANCELLED, DELIVERED, STATUSES

# An order is skewed (too large for one task) if it exceeds both this item count and this fraction of all items.
HUGE_ORDER_ITEMS = 10_000
HUGE_ORDER_SHARE = 0.001


def exclude_cancelled(orders: DataFrame) -> DataFrame:
    """Filter out cancelled orders, which do not count as sales."""
    return orders.filter(F.col("status") != CANCELLED)


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each order's stored total with its gross and net item totals, recording the result in ``verdict``."""
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        total(gross_value(), ITEM_TOTAL_TYPE).alias("gross_amount"),
        total(net_value(), ITEM_TOTAL_TYPE).alias("net_amount"),
    )
    order_total = F.col("total_amount")
    verdict = (
        F.when(F.col("item_count") == 0, "no_items")
        .when(order_total == F.col("net_amount"), "matches_net")
        .when(order_total == F.col("gross_amount"), "matches_gross")
        .otherwise("mismatch")
    )
    return (
        orders.select("order_id", "total_amount")
        .join(item_totals, "order_id", "left")
        .withColumns(
            {
                name: F.zeroifnull(name)
                for name in ("item_count", "gross_amount", "net_amount")
            }
        )
        .withColumns(
            {
                "difference": (order_total - F.col("net_amount")).cast(ITEM_TOTAL_TYPE),
                "verdict": verdict,
            }
        )
    )


def monthly_category_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct buyers, units and net revenue by month and category, excluding cancelled orders.

    Amounts are pre-aggregated by month and category, so the last large shuffle only has to deduplicate
    customer IDs. The ID comes first in each shuffled row so that the remaining fields, which are identical
    for all buyers in a month and category, compress as a single run.
    """
    sales = exclude_cancelled(orders).select(
        "order_id", "customer_id", F.trunc("order_date", "month").alias("order_month")
    )
    sales_lines = union_all(
        lines.join(sales, "order_id") for lines in _category_lines(items, products)
    )
    keys = ["order_month", "category"]
    is_total = F.grouping("customer_id") == 1
    totals_and_buyers = sales_lines.groupingSets(
        [keys, ["customer_id", *keys]], "customer_id", *keys
    ).agg(
        (~is_total).alias("is_buyer"),
        *(
            F.sum(F.when(is_total, F.col(name))).alias(name)
            for name in ("orders", "units", "net")
        ),
    )
    return totals_and_buyers.groupBy(*keys).agg(
        F.sum("orders").alias("order_count"),
        F.count_if("is_buyer").alias("buyer_count"),
        F.sum("units").alias("units"),
        total(F.col("net"), ITEM_TOTAL_TYPE).alias("net_revenue"),
    )


def monthly_order_funnel(orders: DataFrame) -> DataFrame:
    """Compute monthly order counts by status, plus delivered revenue, its month-over-month change and running total.

    Months without orders are included. The unpartitioned windows process at most one row per calendar month.
    """
    metrics = {
        "order_count": F.count("*"),
        **{
            status.lower(): F.count_if(F.col("status") == status) for status in STATUSES
        },
        "delivered_revenue": total(
            F.when(F.col("status") == DELIVERED, F.col("total_amount")), REVENUE_TYPE
        ),
    }
    fill_end_month = F.add_months(
        F.lead("busy_month").over(Window.orderBy("busy_month")), -1
    )
    has_orders = F.col("order_month") == F.col("busy_month")
    monthly_totals = (
        orders.groupBy(F.trunc("order_date", "month").alias("busy_month"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("until", F.coalesce(fill_end_month, "busy_month"))
        .withColumn(
            "order_month",
            F.expr("explode(sequence(busy_month, until, INTERVAL 1 MONTH))"),
        )
        .select(
            "order_month",
            *(
                F.when(has_orders, F.col(name)).otherwise(0).alias(name)
                for name in metrics
            ),
        )
    )
    revenue = F.col("delivered_revenue")
    month_window = Window.orderBy("order_month")
    return monthly_totals.select(
        "*",
        (revenue - F.lag(revenue).over(month_window))
        .cast(REVENUE_TYPE)
        .alias("revenue_change"),
        F.sum(revenue).over(month_window).cast(REVENUE_TYPE).alias("revenue_to_date"),
    )


def inventory_status(
    products: DataFrame, orders: DataFrame, items: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compute stock value, recent units sold and days of cover for every product.

    Recent sales cover the ``lookback_days`` days ending on the latest order date.
    """
    max_date = orders.agg(F.max("order_date")).scalar()
    sales = exclude_cancelled(orders).withColumn(
        "is_recent", F.datediff(max_date, "order_date") < lookback_days
    )
    product_sales = (
        items.join(sales, "order_id")
        .groupBy("product_id")
        .agg(
            F.expr("sum(quantity) FILTER (WHERE is_recent) AS recent_units"),
            F.max("order_date").alias("last_sold"),
        )
    )
    stock_qty = F.col("stock_qty")
    return products.join(product_sales, "product_id", "left").select(
        "product_id",
        stock_qty,
        (stock_qty * F.col("unit_price")).cast(REVENUE_TYPE).alias("stock_value"),
        F.zeroifnull("recent_units").alias("recent_units"),
        "last_sold",
        F.try_divide(stock_qty.cast("double") * lookback_days, "recent_units").alias(
            "days_of_cover"
        ),
    )


def top_products_per_category(
    products: DataFrame, orders: DataFrame, items: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products per category by delivered revenue, breaking ties by lowest product ID.

    Spark applies the rank limit in each task before the shuffle, which avoids shuffling entire categories.
    """
    revenue = (
        items.join(orders.filter(F.col("status") == DELIVERED), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            total(net_value(), ITEM_TOTAL_TYPE).alias("net_revenue"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("net_revenue"), "product_id")
    )
    return (
        revenue.join(products, "product_id")
        .select(
            "category",
            rank.alias("revenue_rank"),
            "product_id",
            "product_name",
            "units",
            "net_revenue",
        )
        .filter(F.col("revenue_rank") <= n)
    )


def price_tier_sales(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate sales and discounts by current price tier and premium membership, excluding cancelled orders."""
    tiers = products.select(
        "product_id", price_tier(F.col("unit_price")).alias("price_tier")
    )
    memberships = (
        exclude_cancelled(orders)
        .join(customers, "customer_id")
        .select("order_id", "is_premium")
    )
    return (
        items.join(tiers, "product_id")
        .join(memberships, "order_id")
        .groupBy("price_tier", "is_premium")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("quantity").alias("units"),
            total(gross_value(), ITEM_TOTAL_TYPE).alias("gross_amount"),
            total(discount_value(), ITEM_TOTAL_TYPE).alias("discount_amount"),
        )
    )


def category_prices_any_spelling(products: DataFrame) -> DataFrame:
    """Summarize prices by category, ignoring case and accents in category names.

    Each category is labelled with its lexicographically smallest spelling. Ties for the most and least
    expensive product are broken by lowest product ID.
    """
    price = F.col("unit_price")
    summary = products.groupBy(fold(F.col("category")).alias("folded")).agg(
        F.min("category").alias("category"),
        F.count_distinct("category").alias("spelling_count"),
        F.count("*").alias("product_count"),
        average_price(price).alias("average_unit_price"),
        F.min_by("product_id", F.struct(-price, "product_id")).alias(
            "dearest_product_id"
        ),
        F.min_by("product_id", F.struct(price, "product_id")).alias(
            "cheapest_product_id"
        ),
    )
    return summary.drop("folded")


def _category_lines(items: DataFrame, products: DataFrame) -> list[DataFrame]:
    """Return item ``units`` and ``net`` amounts, with ``orders`` set to 1 once per order and category, otherwise 0.

    Items are partitioned by ``order_id`` alone so that a later join to orders avoids another shuffle. That would
    send a skewed order to a single task, so any skewed orders go in a second DataFrame that is partially
    aggregated before the shuffle.
    """
    lines = items.join(products.select("product_id", "category"), "product_id")
    keys = ["order_id", "category"]
    skewed_order_ids = _find_skewed_orders(items)
    is_skewed = F.col("order_id").isin(skewed_order_ids)
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)) == 1
    non_skewed_lines = (
        lines.filter(~is_skewed)
        .repartition("order_id")
        .withColumn("orders", is_first.cast("int"))
        .select(
            *keys, "orders", F.col("quantity").alias("units"), net_value().alias("net")
        )
    )
    skewed_totals = (
        lines.filter(is_skewed)
        .groupBy(*keys)
        .agg(
            F.lit(1).alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(net_value()).alias("net"),
        )
    )
    return [non_skewed_lines, skewed_totals] if skewed_order_ids else [non_skewed_lines]


def _find_skewed_orders(items: DataFrame) -> list[int]:
    """Find skewed order IDs with a bounded-size sketch. They affect the aggregation strategy, not the results."""
    sketch = items.filter("order_id IS NOT NULL").selectExpr(
        f"approx_top_k(order_id, {round(1 / HUGE_ORDER_SHARE)}) AS largest",
        "count(*) AS total_items",
    )
    top_orders = sketch.select(
        F.inline("largest").alias("order_id", "item_estimate"), "total_items"
    )
    threshold = F.greatest(
        F.lit(HUGE_ORDER_ITEMS), HUGE_ORDER_SHARE * F.col("total_items")
    )
    return [
        row.order_id
        for row in top_orders.filter(F.col("item_estimate") > threshold).collect()
    ]
