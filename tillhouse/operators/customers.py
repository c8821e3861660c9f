"""Customer analytics. Orders can be heavily skewed, so no customer's orders are collected in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_months_between
from tillhouse.functions.money import REVENUE_TYPE, total
from tillhouse.operators.ordering import with_preceding_totals
from tillhouse.operators.sales import exclude_cancelled
from tillhouse.schema import DELIVERED


def customer_demographics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Roll up customer, premium member and buyer counts and delivered revenue by city, by state and overall."""
    delivered_amount = F.when(F.col("status") == DELIVERED, F.col("total_amount"))
    buyers = orders.groupBy("customer_id").agg(
        F.lit(True).alias("is_buyer"), F.sum(delivered_amount).alias("delivered")
    )
    count_cols = ("customer_count", "premium_count", "buyer_count")
    city_totals = (
        customers.join(buyers, "customer_id", "left")
        .groupBy("state", "city")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if("is_premium").alias("premium_count"),
            F.count_if("is_buyer").alias("buyer_count"),
            F.sum("delivered").alias("delivered"),
        )
    )
    area_totals = city_totals.rollup("state", "city").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS area_level"
        ),
        *(F.sum(name).alias(name) for name in count_cols),
        total(F.col("delivered"), REVENUE_TYPE).alias("delivered_revenue"),
    )
    return area_totals.select(
        "area_level", "state", "city", *count_cols, "delivered_revenue"
    )


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Return each order's sequence number, days since the previous order and cumulative spend, per customer.

    Cancelled orders are excluded.
    """
    history = with_preceding_totals(
        exclude_cancelled(orders).drop("status"),
        keys=["customer_id"],
        order=["order_date", "order_id"],
        sums={"orders_before": F.lit(1), "spent_before": F.col("total_amount")},
        maxima={"previous_date": F.col("order_date")},
    )
    return history.select(
        "order_id",
        "customer_id",
        "order_date",
        (F.col("orders_before") + 1).alias("order_number"),
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        (F.col("spent_before") + F.col("total_amount"))
        .cast(REVENUE_TYPE)
        .alias("spent_to_date"),
    )


def join_cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return active customers and revenue for each monthly signup cohort, by months since signup.

    Cancelled orders and orders dated before the customer's ``join_date`` are excluded.
    """
    cohort_members = customers.select(
        "customer_id", "join_date", F.trunc("join_date", "month").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    # Pre-aggregate to one row per customer and day to limit skew in the join.
    daily_spend = (
        exclude_cancelled(orders)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("total_amount").alias("spent"))
    )
    activity = (
        daily_spend.join(cohort_members, "customer_id")
        .filter("order_date >= join_date")
        .groupBy(
            "cohort_month",
            calendar_months_between(F.col("cohort_month"), F.col("order_date")).alias(
                "months_after"
            ),
        )
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            total(F.col("spent"), REVENUE_TYPE).alias("revenue"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "active_customers", "revenue"
    )
