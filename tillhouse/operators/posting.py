"""Post order transactions and update stock. A transaction is the orders and items that share a ``batch_id``."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_utc_date
from tillhouse.operators import constraints
from tillhouse.operators.batches import (
    Demand,
    Resource,
    batch_outcomes,
    find_rejections,
    exclude_batches,
)
from tillhouse.operators.conform import conform_schema
from tillhouse.operators.joins import lookup, prefilter_by_keys
from tillhouse.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, ShopTables, Table

STOCK_DEMAND = Demand(
    rule="short_stock",
    table=ORDER_ITEMS,
    field=ORDER_ITEMS["product_id"],
    # Unknown products get unlimited stock so they are reported only as orphans, not also as stock shortages.
    resource=Resource(
        PRODUCTS,
        PRODUCTS.key,
        free_if_stored="stock_qty",
        free_otherwise=f"{2**63 - 1}L",
    ),
    units="IF(quantity > 0, quantity, NULL)",
)


class PostingResult(NamedTuple):
    """The changes produced by posting transactions.

    ``orders`` and ``order_items`` are the rows to append, each with its ``batch_id``. ``products``
    holds the updated row for every product whose stock decreased. ``transactions`` has ``batch_id``,
    ``order_rows``, ``item_rows`` and ``committed``. ``rejections`` lists why uncommitted transactions failed.
    """

    orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    transactions: DataFrame
    rejections: DataFrame


def post_transactions(
    stored: ShopTables, orders: DataFrame, items: DataFrame, as_of: date | None = None
) -> PostingResult:
    """Apply each transaction atomically, as if they ran sequentially in ascending ``batch_id`` order.

    A transaction commits if its rows pass every rule and stock is sufficient, given the stored tables and
    earlier commits. ``order_date`` is overwritten with ``as_of``, or by default the UTC date of ``sent_at``.
    Order totals are accepted as provided and are not reconciled with the items.
    """
    orders, items = _conform(orders, items, as_of)
    rejections = find_rejections(
        {ORDERS: orders, ORDER_ITEMS: items}, stored, [STOCK_DEMAND]
    )
    posted_items = exclude_batches(items, rejections).select(
        *ORDER_ITEMS.columns, "batch_id"
    )
    sold_products = prefilter_by_keys(
        stored[PRODUCTS], items.select("product_id")
    ).join(_units_ordered(posted_items), "product_id")
    return PostingResult(
        orders=exclude_batches(orders, rejections).select(*ORDERS.columns, "batch_id"),
        order_items=posted_items,
        products=sold_products.withColumn(
            "stock_qty", F.expr("int(stock_qty - units_ordered)")
        ).select(*PRODUCTS.columns),
        transactions=batch_outcomes(
            {"order_rows": orders, "item_rows": items}, rejections, "committed"
        ),
        rejections=rejections,
    )


def precheck_transactions(
    stored: ShopTables, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Validate each transaction independently against the stored tables and count its violations.

    ``bad_rows`` violate a row rule, ``key_conflicts`` have a key that already exists or is duplicated in the
    transaction, ``orphan_rows`` reference a missing parent, and ``short_products`` have insufficient stock.
    """
    orders, items = _conform(orders, items)
    batch_orders = orders.selectExpr(
        "batch_id", "order_id", "true AS own_order"
    ).distinct()
    items = lookup(
        _flag_stored_keys(items, stored, ORDER_ITEMS, ORDERS),
        batch_orders,
        ["batch_id", "order_id"],
        "left",
    )
    items = items.join(
        stored[PRODUCTS].select("product_id", "stock_qty"), "product_id", "left"
    )
    missing_order = "order_id IS NOT NULL AND in_orders IS NULL AND own_order IS NULL"
    missing_product = "product_id IS NOT NULL AND stock_qty IS NULL"
    # Emit two rows per item: one keyed by item id for constraint checks, one by product id for the stock check.
    item_rows = items.withColumn(
        "bad", constraints.violates_row_rule(ORDER_ITEMS)
    ).selectExpr(
        "batch_id",
        f"""stack(2,
            'item', item_id, in_order_items, bad, {missing_order} OR {missing_product}, NULL, NULL,
            'product', product_id, NULL, false, false, IF(quantity > 0, quantity, NULL), stock_qty
        ) AS (kind, key, is_stored, bad, orphan, units, stock)""",
    )
    orders = _flag_stored_keys(orders, stored, ORDERS, CUSTOMERS).withColumn(
        "bad", constraints.violates_row_rule(ORDERS)
    )
    missing_customer = "customer_id IS NOT NULL AND in_customers IS NULL"
    order_rows = orders.selectExpr(
        "batch_id",
        "'order'",
        "order_id",
        "in_orders",
        "bad",
        missing_customer,
        "NULL AS units",
        "NULL AS stock",
    )

    violation_exprs = {
        "bad_rows": "count_if(bad)",
        "key_conflicts": "IF(kind != 'product' AND (count(key) > 1 OR bool_or(is_stored)), count(*), 0)",
        "orphan_rows": "count_if(orphan)",
        "short_products": "IF(sum(units) > max(stock), 1, 0)",
    }
    by_key = item_rows.union(order_rows).groupBy("batch_id", "kind", "key")
    counts = by_key.agg(
        *(F.expr(expr).alias(name) for name, expr in violation_exprs.items())
    )
    totals = counts.groupBy("batch_id").agg(
        *(F.sum(name).alias(name) for name in violation_exprs)
    )
    return totals.withColumn("would_commit", F.greatest(*violation_exprs) == 0)


def decrement_stock(products: DataFrame, items: DataFrame) -> DataFrame:
    """Subtract each product's total positive quantity from its stock, unless the stock would go negative.

    Returns every product with its updated ``stock_qty``, plus ``stock_before``, ``units_ordered`` and ``refused``.
    """
    return (
        products.join(_units_ordered(items), "product_id", "left")
        .withColumns(
            {
                "units_ordered": F.zeroifnull("units_ordered"),
                "stock_before": F.col("stock_qty"),
            }
        )
        .withColumn("refused", F.expr("units_ordered > greatest(stock_before, 0)"))
        .withColumn(
            "stock_qty",
            F.expr("int(IF(refused, stock_before, stock_before - units_ordered))"),
        )
    )


def _conform(
    orders: DataFrame, items: DataFrame, as_of: date | None = None
) -> tuple[DataFrame, DataFrame]:
    order_date = F.lit(as_of) if as_of else to_utc_date(F.col("sent_at"))
    return conform_schema(
        orders.withColumn("order_date", order_date), ORDERS
    ), conform_schema(items, ORDER_ITEMS)


def _units_ordered(items: DataFrame) -> DataFrame:
    return (
        items.filter("quantity > 0")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_ordered"))
    )


def _flag_stored_keys(df: DataFrame, stored: ShopTables, *tables: Table) -> DataFrame:
    """Add an ``in_<table>`` flag per table: true if the row's key value exists in that table, otherwise null."""
    for table in tables:
        df = df.join(
            stored[table].selectExpr(table.key.name, f"true AS in_{table.name}"),
            table.key.name,
            "left",
        )
    return df
