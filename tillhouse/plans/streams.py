"""Streaming plans, each backfilled from stored tables in several batches and restarted after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.catalogue import get_current_listings, open_catalogue
from tillhouse.jobs.posting import LEDGER_SCHEMAS
from tillhouse.operators.conform import conform_schema
from tillhouse.schema import ORDER_ITEMS, ORDERS
from tillhouse.sources.archives import LISTING_FILES, read_archive
from tillhouse.sources.journal import Journal
from tillhouse.sources.tables import read_incoming, read_stored
from tillhouse.streaming import items, listings, matching, posting, revenue
from tillhouse.streaming.replay import Replay
from tillhouse.workspace import scratch_folder


def stream_post_orders(spark: SparkSession, location: str) -> DataFrame:
    """Post incoming transactions as a stream and return the inserted orders with their item counts."""
    replay, output_path = _prepare_backfill(spark)
    transactions = posting.to_transaction_rows(
        *(read_incoming(spark, location, table) for table in (ORDERS, ORDER_ITEMS))
    )
    landing = replay.in_order("transactions", transactions, "batch_id")
    replay.run(
        lambda: posting.stream_post_orders(spark, landing, location, output_path)
    )

    ledger = Journal(spark, output_path, LEDGER_SCHEMAS)
    new_orders = ledger.read(ORDERS.name)
    new_items = ledger.read(ORDER_ITEMS.name)
    item_counts = new_items.groupBy("order_id").agg(F.count("*").alias("item_count"))
    return new_orders.join(item_counts, "order_id", "left").fillna({"item_count": 0})


def stream_status_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Compute the daily order count and revenue per status from an unordered stream of orders."""
    replay, output_path = _prepare_backfill(spark)
    landing = replay.scattered(
        "orders", read_stored(spark, location, ORDERS), "order_id"
    )
    replay.run(lambda: revenue.stream_status_revenue(spark, landing, output_path))
    return revenue.read_daily_revenue(spark, output_path)


def stream_match_items_to_orders(spark: SparkSession, location: str) -> DataFrame:
    """Left join each streamed item to the matching order rows sent within one hour of it."""
    replay, output_path = _prepare_backfill(spark)
    landings = [
        replay.in_order(table.name, read_incoming(spark, location, table), "row_id")
        for table in (ORDERS, ORDER_ITEMS)
    ]
    replay.run(
        lambda: matching.stream_match_items_to_orders(spark, *landings, output_path)
    )
    return matching.report_unmatched_items(spark, output_path)


def stream_validate_items(spark: SparkSession, location: str) -> DataFrame:
    """Return the parsed values and validation result of every streamed item, whether valid or quarantined."""
    replay, output_path = _prepare_backfill(spark)
    landing = replay.scattered(
        "items", read_incoming(spark, location, ORDER_ITEMS), "row_id"
    )
    replay.run(
        lambda: items.stream_validate_items(spark, landing, location, output_path)
    )

    journal = Journal(spark, output_path, items.VALIDATED_ITEMS_SCHEMAS)
    columns = ["row_id", "quantity", "unit_price", "discount_pct", "verdict"]
    valid_items = journal.read("valid").withColumn("verdict", F.lit(items.VALID))
    return valid_items.select(columns).union(
        conform_schema(journal.read("quarantine"), ORDER_ITEMS).select(columns)
    )


def stream_stock_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Emit one alert per product, on the first streamed item at which cumulative demand exceeds stock."""
    replay, output_path = _prepare_backfill(spark)
    landing = replay.in_order(
        "items", read_incoming(spark, location, ORDER_ITEMS), "row_id"
    )
    replay.run(lambda: items.stream_stock_alerts(spark, landing, location, output_path))
    return Journal(spark, output_path, items.STOCK_ALERT_SCHEMAS).read("alerts")


def stream_clean_listings(spark: SparkSession, location: str) -> DataFrame:
    """Return one cleaned row per product from an unordered stream of listing files."""
    replay, output_path = _prepare_backfill(spark)
    landing = replay.scattered_files(
        "listings", read_archive(spark, location, LISTING_FILES)
    )
    replay.run(lambda: listings.stream_clean_listings(spark, landing, output_path))
    return get_current_listings(open_catalogue(spark, output_path)).drop("origin")


def _prepare_backfill(spark: SparkSession) -> tuple[Replay, str]:
    """Return a ``Replay`` and an output path, both under a new scratch folder."""
    folder = scratch_folder(spark, "stream")
    return Replay(spark, folder), f"{folder}/output"
