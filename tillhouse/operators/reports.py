"""Standard shop reports: projections, filters, aggregations and joins over the stored tables.

By default, strings are compared exactly and filter columns are not wrapped in functions, so predicates push down to
the Parquet scan. With ``any_spelling``, comparisons ignore case and accents, and each group is labelled with its
lexicographically smallest value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import average_price, price_tier
from tillhouse.functions.text import fold
from tillhouse.operators.joins import skewed_left_join
from tillhouse.schema import CANCELLED, DELIVERED


def with_insensitive_collation(df: DataFrame) -> DataFrame:
    """Apply a case- and accent-insensitive collation, the default in many databases, to all string columns.

    This disables predicate pushdown on those columns, and grouping by them requires a sort.
    """
    return df.withColumns(
        {
            name: F.collate(name, "UNICODE_CI_AI")
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def project_columns(
    df: DataFrame, columns: Sequence[str] = ("first_name", "last_name", "city")
) -> DataFrame:
    """Select the given columns, defaulting to customer name and city."""
    return df.select(*columns)


def distinct_values(
    df: DataFrame, column: str = "category", any_spelling: bool = False
) -> DataFrame:
    """Return the distinct values of a column."""
    return _aggregate_by_value(df, column, any_spelling)


def filter_equals(
    orders: DataFrame, status: str = DELIVERED, any_spelling: bool = False
) -> DataFrame:
    """Return orders with the given status."""
    return orders.filter(_equals("status", status, any_spelling))


def filter_category_price(
    products: DataFrame,
    category: str = "Electronics",
    price_threshold: int = 2000,
    any_spelling: bool = False,
) -> DataFrame:
    """Return products in ``category`` priced strictly above ``price_threshold``."""
    return products.filter(
        _equals("category", category, any_spelling)
        & (F.col("unit_price") > price_threshold)
    )


def filter_joined_in_state(
    customers: DataFrame,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
    state: str = "Maharashtra",
    any_spelling: bool = False,
) -> DataFrame:
    """Return customers in ``state`` who joined between ``start`` and ``end``, inclusive."""
    return customers.filter(
        F.col("join_date").between(start, end) & _equals("state", state, any_spelling)
    )


def filter_period_excluding(
    orders: DataFrame,
    start: date = date(2024, 8, 10),
    end: date = date(2024, 8, 25),
    status: str = CANCELLED,
    any_spelling: bool = False,
) -> DataFrame:
    """Return orders placed between ``start`` and ``end``, inclusive, excluding those with ``status``."""
    return orders.filter(
        F.col("order_date").between(start, end)
        & ~_equals("status", status, any_spelling)
    )


def filter_on_date(
    orders: DataFrame, order_date: date = date(2024, 8, 15)
) -> DataFrame:
    """Return orders placed on the given date."""
    return orders.filter(F.col("order_date") == order_date)


def filter_year_range(customers: DataFrame, year: int = 2024) -> DataFrame:
    """Return customers who joined in the given year. A range predicate allows data skipping, unlike ``year()``."""
    return customers.filter(
        F.col("join_date").between(date(year, 1, 1), date(year, 12, 31))
    )


def case_price_tier(
    products: DataFrame, low: int = 1000, high: int = 3000
) -> DataFrame:
    """Return each product's name, price and price tier: Budget, Mid-Range or Premium."""
    return products.select(
        "product_name",
        "unit_price",
        price_tier(F.col("unit_price"), low, high).alias("price_tier"),
    )


def join_inner(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders to customer names, dropping orders with no matching customer."""
    joined = orders.join(customers, "customer_id")
    return joined.select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


def join_left(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join customers to orders. Customers without orders appear once, with null order columns."""
    return skewed_left_join(
        customers.select("customer_id", "first_name", "last_name"),
        orders.select("customer_id", "order_id", "order_date", "total_amount"),
        "customer_id",
    )


def join_three_way(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join items to orders and products, returning the product name and the price at the time of sale."""
    return (
        items.join(orders.select("order_id"), "order_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("order_id", "product_name", "quantity", "unit_price", "discount_pct")
    )


def agg_count(orders: DataFrame) -> DataFrame:
    """Count all orders."""
    return orders.agg(F.count("*").alias("total_orders"))


def agg_filtered_sum(
    orders: DataFrame, status: str = DELIVERED, any_spelling: bool = False
) -> DataFrame:
    """Sum the revenue of orders with the given status. The sum is null if no orders match."""
    revenue = F.sum("total_amount").alias(f"total_{status.lower()}_revenue")
    return filter_equals(orders, status, any_spelling).agg(revenue)


def agg_group_avg(products: DataFrame, any_spelling: bool = False) -> DataFrame:
    """Compute the average price per category."""
    avg_price = average_price(F.col("unit_price")).alias("average_unit_price")
    return _aggregate_by_value(products, "category", any_spelling, avg_price)


def agg_status_revenue(orders: DataFrame, any_spelling: bool = False) -> DataFrame:
    """Compute order count and revenue per status, sorted by revenue descending."""
    agg_exprs = F.count("*").alias("order_count"), F.sum("total_amount").alias(
        "total_revenue"
    )
    return _aggregate_by_value(orders, "status", any_spelling, *agg_exprs).orderBy(
        F.desc("total_revenue"), "status"
    )


def agg_group_min_max(products: DataFrame, any_spelling: bool = False) -> DataFrame:
    """Compute the maximum and minimum price per category."""
    agg_exprs = F.max("unit_price").alias("most_expensive_product"), F.min(
        "unit_price"
    ).alias("cheapest_product")
    return _aggregate_by_value(products, "category", any_spelling, *agg_exprs)


def agg_having(
    products: DataFrame, price_threshold: int = 2000, any_spelling: bool = False
) -> DataFrame:
    """Return categories whose average price is strictly above ``price_threshold``."""
    return agg_group_avg(products, any_spelling).filter(
        F.col("average_unit_price") > price_threshold
    )


def agg_conditional(
    orders: DataFrame, status: str = DELIVERED, any_spelling: bool = False
) -> DataFrame:
    """Count orders with and without the given status in a single row. Both counts are null for empty input."""
    matches = _equals("status", status, any_spelling)
    return orders.agg(
        F.sum(F.when(matches, 1).otherwise(0)).alias(status.lower()),
        F.sum(F.when(~matches, 1).otherwise(0)).alias(f"not_{status.lower()}"),
    )


def _equals(column: str, value: str, any_spelling: bool) -> Column:
    return (
        fold(F.col(column)) == fold(F.lit(value))
        if any_spelling
        else F.col(column) == value
    )


def _aggregate_by_value(
    df: DataFrame, column: str, any_spelling: bool, *agg_exprs: Column
) -> DataFrame:
    if any_spelling:
        grouped = df.groupBy(fold(F.col(column)).alias("_folded"))
        return grouped.agg(F.min(column).alias(column), *agg_exprs).drop("_folded")
    return (
        df.groupBy(column).agg(*agg_exprs)
        if agg_exprs
        else df.select(column).distinct()
    )
