"""Sales, inventory and customer analytics queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, customers, sales, sketches
from tillhouse.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.tables import read_tables, read_stored


def reconcile_order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each order's stored total against its item totals."""
    return sales.reconcile_order_totals(
        *read_tables(spark, location, ORDERS, ORDER_ITEMS)
    )


def monthly_category_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate orders, distinct buyers, units and net revenue by month and category."""
    return sales.monthly_category_revenue(
        *read_tables(spark, location, ORDERS, ORDER_ITEMS, PRODUCTS)
    )


def monthly_order_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly order counts by status, plus delivered revenue, its month-over-month change and running total."""
    return sales.monthly_order_funnel(read_stored(spark, location, ORDERS))


def inventory_status(spark: SparkSession, location: str) -> DataFrame:
    """Compute each product's stock value, units sold in the last 30 days of order data, and days of cover."""
    return sales.inventory_status(
        *read_tables(spark, location, PRODUCTS, ORDERS, ORDER_ITEMS)
    )


def top_products_per_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten products per category by delivered revenue."""
    return sales.top_products_per_category(
        *read_tables(spark, location, PRODUCTS, ORDERS, ORDER_ITEMS)
    )


def price_tier_sales(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales and discounts by price tier and premium membership."""
    return sales.price_tier_sales(
        *read_tables(spark, location, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    )


def category_prices_any_spelling(spark: SparkSession, location: str) -> DataFrame:
    """Summarize prices by category, ignoring case and accents, with the most and least expensive products."""
    return sales.category_prices_any_spelling(read_stored(spark, location, PRODUCTS))


def customer_demographics(spark: SparkSession, location: str) -> DataFrame:
    """Roll up customers, premium members, buyers and delivered revenue by city, by state and overall."""
    return customers.customer_demographics(
        *read_tables(spark, location, CUSTOMERS, ORDERS)
    )


def customer_order_history(spark: SparkSession, location: str) -> DataFrame:
    """Number each customer's orders chronologically, with days since the previous order and cumulative spend."""
    return customers.customer_order_history(read_stored(spark, location, ORDERS))


def join_cohort_activity(spark: SparkSession, location: str) -> DataFrame:
    """Compute active customers and revenue for each monthly signup cohort, by months since signup."""
    return customers.join_cohort_activity(
        *read_tables(spark, location, CUSTOMERS, ORDERS)
    )


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Find all frequent product itemsets with a minimum support of both 5 baskets and 0.05% of all baskets."""
    return baskets.products_bought_together(read_stored(spark, location, ORDER_ITEMS))


def approx_order_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate quantiles of order amounts per status."""
    return sketches.approx_order_quantiles(read_stored(spark, location, ORDERS))


def approx_best_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Find products that account for at least 0.5% of all items, with estimated counts."""
    return sketches.approx_best_sellers(read_stored(spark, location, ORDER_ITEMS))
