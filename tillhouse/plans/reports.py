"""Plans that run the standard reports, individually or as a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import reports as jobs
from tillhouse.operators import ordering, reports
from tillhouse.operators.frames import union_all
from tillhouse.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.clustered import summarize_clusters
from tillhouse.sources.tables import read_tables, read_stored
from tillhouse.workspace import scratch_folder


def run_shop_reports(spark: SparkSession, location: str) -> DataFrame:
    """Write all 21 standard reports and return the row count of each."""
    return jobs.run_shop_reports(
        spark, location, scratch_folder(spark, "reports")
    ).drop("control_total")


def run_shop_reports_any_spelling(spark: SparkSession, location: str) -> DataFrame:
    """Write all 21 standard reports ignoring case and accents, and return each one's row count and sum of decimals."""
    return jobs.run_shop_reports(
        spark, location, scratch_folder(spark, "reports"), any_spelling=True
    )


def write_clustered(spark: SparkSession, location: str) -> DataFrame:
    """Write orders and customers in their clustered layouts and summarize each cluster."""
    clustered_tables = jobs.cluster_tables(
        spark, location, scratch_folder(spark, "clustered")
    )
    return union_all(
        summarize_clusters(df, layout) for layout, df in clustered_tables.items()
    )


def lookup_clustered(spark: SparkSession, location: str) -> DataFrame:
    """Write the clustered tables once, then run five lookups on them: by day, period, status, state and city."""
    folder = scratch_folder(spark, "clustered")
    jobs.cluster_tables(spark, location, folder)
    return jobs.lookup_clustered(spark, folder)


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    """Return the full customers table."""
    return read_stored(spark, location, CUSTOMERS)


def project_columns(spark: SparkSession, location: str) -> DataFrame:
    """Select each customer's first name, last name and city."""
    return reports.project_columns(read_stored(spark, location, CUSTOMERS))


def distinct_values(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct product categories."""
    return reports.distinct_values(read_stored(spark, location, PRODUCTS))


def filter_equals(spark: SparkSession, location: str) -> DataFrame:
    """Return delivered orders."""
    return reports.filter_equals(read_stored(spark, location, ORDERS))


def filter_category_price(spark: SparkSession, location: str) -> DataFrame:
    """Return Electronics products priced above 2000."""
    return reports.filter_category_price(read_stored(spark, location, PRODUCTS))


def filter_joined_in_state(spark: SparkSession, location: str) -> DataFrame:
    """Return customers in Maharashtra who joined in 2024."""
    return reports.filter_joined_in_state(read_stored(spark, location, CUSTOMERS))


def filter_period_excluding(spark: SparkSession, location: str) -> DataFrame:
    """Return orders placed from 10 to 25 August 2024, excluding cancelled orders."""
    return reports.filter_period_excluding(read_stored(spark, location, ORDERS))


def filter_on_date(spark: SparkSession, location: str) -> DataFrame:
    """Return orders placed on 15 August 2024."""
    return reports.filter_on_date(read_stored(spark, location, ORDERS))


def filter_year_range(spark: SparkSession, location: str) -> DataFrame:
    """Return customers who joined in 2024."""
    return reports.filter_year_range(read_stored(spark, location, CUSTOMERS))


def case_price_tier(spark: SparkSession, location: str) -> DataFrame:
    """Assign a price tier to each product."""
    return reports.case_price_tier(read_stored(spark, location, PRODUCTS))


def join_inner(spark: SparkSession, location: str) -> DataFrame:
    """Inner join orders to customers to add the customer's name."""
    return reports.join_inner(*read_tables(spark, location, ORDERS, CUSTOMERS))


def join_left(spark: SparkSession, location: str) -> DataFrame:
    """Left join customers to orders, keeping customers with no orders."""
    return reports.join_left(*read_tables(spark, location, CUSTOMERS, ORDERS))


def join_three_way(spark: SparkSession, location: str) -> DataFrame:
    """Join order items to orders and products to add the product name."""
    return reports.join_three_way(
        *read_tables(spark, location, ORDERS, ORDER_ITEMS, PRODUCTS)
    )


def agg_count(spark: SparkSession, location: str) -> DataFrame:
    """Count all orders."""
    return reports.agg_count(read_stored(spark, location, ORDERS))


def agg_filtered_sum(spark: SparkSession, location: str) -> DataFrame:
    """Return the total revenue from delivered orders."""
    return reports.agg_filtered_sum(read_stored(spark, location, ORDERS))


def agg_group_avg(spark: SparkSession, location: str) -> DataFrame:
    """Return the average price per category."""
    return reports.agg_group_avg(read_stored(spark, location, PRODUCTS))


def agg_status_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return the order count and revenue per status, sorted by revenue descending."""
    return reports.agg_status_revenue(read_stored(spark, location, ORDERS))


def agg_group_min_max(spark: SparkSession, location: str) -> DataFrame:
    """Return the maximum and minimum price per category."""
    return reports.agg_group_min_max(read_stored(spark, location, PRODUCTS))


def agg_having(spark: SparkSession, location: str) -> DataFrame:
    """Return categories whose average price is above 2000."""
    return reports.agg_having(read_stored(spark, location, PRODUCTS))


def agg_conditional(spark: SparkSession, location: str) -> DataFrame:
    """Return the counts of delivered and undelivered orders in a single row."""
    return reports.agg_conditional(read_stored(spark, location, ORDERS))


def sort_desc(spark: SparkSession, location: str) -> DataFrame:
    """Sort orders by amount descending and add each row's position."""
    return ordering.sort_desc(
        read_stored(spark, location, ORDERS), by="total_amount", tie_break="order_id"
    )
