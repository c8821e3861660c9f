"""Exact decimal arithmetic on prices and order items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result types for sums of order totals and item values. Casting to them rounds half away from zero.
REVENUE_TYPE = "decimal(22,2)"
ITEM_TOTAL_TYPE = "decimal(28,2)"


def gross_value() -> Column:
    """Return an order item's quantity multiplied by its unit price."""
    return F.expr("quantity * unit_price")


def discount_value() -> Column:
    """Return an order item's unrounded discount amount, treating a null percentage as zero."""
    return gross_value() * F.expr("coalesce(discount_pct, 0.00) * 0.01")


def net_value() -> Column:
    """Return an order item's unrounded value after discount."""
    return gross_value() * F.expr("(100.00 - coalesce(discount_pct, 0.00)) * 0.01")


def total(amount: Column, result_type: str) -> Column:
    """Return the exact sum, rounded once to ``result_type``, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount).cast(result_type), F.lit(0))


def average_price(price: Column) -> Column:
    """Return the exact mean to six decimal places. Avoids ``avg``, which uses doubles for low-precision decimals."""
    return F.try_divide(F.sum(price), F.count(price)).cast("decimal(14,6)")


def price_tier(price: Column, low: int = 1000, high: int = 3000) -> Column:
    """Classify a price as Budget (below ``low``), Mid-Range (``low`` to ``high`` inclusive) or otherwise Premium."""
    return (
        F.when(price < low, "Budget")
        .when(price <= high, "Mid-Range")
        .otherwise("Premium")
    )
