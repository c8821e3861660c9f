"""Plans for inserts, updates and transactions. Each runs a job and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import loading
from tillhouse.jobs import posting as bookkeeping
from tillhouse.operators import batches, posting
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import with_shuffle_hint
from tillhouse.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.tables import read_incoming, read_shop, read_stored
from tillhouse.workspace import scratch_folder


def load_shop_database(spark: SparkSession, location: str) -> DataFrame:
    """Load all incoming batches into the four tables and report whether each batch was accepted."""
    return loading.load_shop_database(spark, location, scratch_folder(spark, "load"))


def migrate_legacy_tables(spark: SparkSession, location: str) -> DataFrame:
    """Enforce all constraints on the legacy tables and return the violations of each quarantined row."""
    quarantined_by_table = loading.migrate_legacy_tables(
        spark, location, scratch_folder(spark, "migrated")
    )
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "row_id", "inline(reasons)")
        for table, df in quarantined_by_table.items()
    )


def append_validated(spark: SparkSession, location: str) -> DataFrame:
    """Append the incoming batches in which every row is valid and return the updated customers table."""
    return loading.append_validated(spark, location, scratch_folder(spark, "append"))


def upsert_products(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the latest valid version of each incoming product and return the updated products table."""
    return loading.upsert_products(spark, location, scratch_folder(spark, "upsert"))


def decrement_stock(spark: SparkSession, location: str) -> DataFrame:
    """Subtract all incoming quantities in one bulk update and return each product's stock before and after."""
    products = loading.decrement_stock(spark, location, scratch_folder(spark, "stock"))
    return products.selectExpr(
        "product_id",
        "stock_before",
        "units_ordered",
        "refused",
        "stock_qty AS stock_after",
    )


def precheck_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Validate each incoming transaction in isolation and report any rejection reasons. Nothing is written."""
    orders = read_incoming(spark, location, ORDERS)
    items = read_incoming(spark, location, ORDER_ITEMS)
    return posting.precheck_transactions(read_shop(spark, location), orders, items)


def post_orders(spark: SparkSession, location: str) -> DataFrame:
    """Post the incoming transactions and report whether each one committed."""
    return bookkeeping.post_orders(
        spark, location, scratch_folder(spark, "books")
    ).read("transactions")


def rejection_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Count the incoming transactions each rule would reject, to help prioritize fixes to the feed."""
    orders = read_incoming(spark, location, ORDERS)
    items = read_incoming(spark, location, ORDER_ITEMS)
    return batches.summarize_rejections(
        posting.post_transactions(read_shop(spark, location), orders, items).rejections
    )


def post_orders_restart(spark: SparkSession, location: str) -> DataFrame:
    """Simulate recovery from a crash during posting and return each product's resulting stock.

    The first half of the transactions is committed. For the second half only the orders are staged,
    as if the job had crashed before writing the items. The job then runs twice: the first run
    completes the posting and the second is a no-op.
    """
    output_path = scratch_folder(spark, "books")
    partial_ledger = bookkeeping.open_ledger(spark, location, output_path)
    if halves := bookkeeping.get_pending_transactions(
        partial_ledger, location, steps=2
    ):
        partial_ledger.commit(
            bookkeeping.POSTING, bookkeeping.prepare_posting(partial_ledger, *halves[0])
        )
        partial_ledger.stage(
            {
                ORDERS.name: bookkeeping.prepare_posting(partial_ledger, *halves[1])[
                    ORDERS.name
                ]
            }
        )
    bookkeeping.post_orders(spark, location, output_path)
    ledger = bookkeeping.post_orders(spark, location, output_path)

    posted_totals = (
        ledger.read(ORDER_ITEMS.name)
        .groupBy("product_id")
        .agg(F.count("*").alias("items"), F.sum("quantity").alias("units"))
    )
    return (
        read_stored(spark, location, PRODUCTS)
        .selectExpr("product_id", "stock_qty AS stock_before")
        .join(
            with_shuffle_hint(bookkeeping.get_shop_snapshot(ledger)[PRODUCTS]),
            "product_id",
        )
        .join(with_shuffle_hint(posted_totals), "product_id", "left")
        .selectExpr(
            "product_id",
            "stock_before",
            "coalesce(items, 0) AS items_posted",
            "coalesce(units, 0) AS units_posted",
            "stock_qty AS stock_after",
        )
    )
