"""Streaming job that posts order transactions to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tillhouse.jobs.posting import prepare_posting, open_ledger, filter_unprocessed
from tillhouse.schema import ORDER_ITEMS, ORDERS, struct_of
from tillhouse.sources.journal import Journal
from tillhouse.streaming.deliveries import start_journal_stream, read_parquet_stream
from tillhouse.workspace import checkpoint

# Each row holds either an order or an item. Sharing one feed keeps a transaction within a single micro-batch.
TRANSACTION_SCHEMA = struct_of(
    batch_id=LongType(), order=ORDERS.incoming_schema, item=ORDER_ITEMS.incoming_schema
)


def to_transaction_rows(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Combine incoming orders and items into one DataFrame with ``TRANSACTION_SCHEMA``."""
    nested_orders_df = orders_df.select("batch_id", F.struct("*").alias("order"))
    nested_items_df = items_df.select("batch_id", F.struct("*").alias("item"))
    return nested_orders_df.unionByName(nested_items_df, allowMissingColumns=True)


def stream_post_orders(
    spark: SparkSession,
    landing: str,
    source: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Post incoming transactions to the ledger at ``output``, initialized from the tables at ``source``.

    Transactions must arrive atomically and in ascending ``batch_id`` order, e.g. by moving in complete directories.
    Redelivered rows are skipped, and rows that arrive after their transaction are rejected.
    """
    transactions_df = read_parquet_stream(spark, landing, TRANSACTION_SCHEMA)
    return start_journal_stream(
        transactions_df, open_ledger(spark, source, output), _build_batch_posting, every
    )


def _build_batch_posting(books: Journal, delivery: DataFrame) -> dict[str, DataFrame]:
    incoming_dfs = (
        delivery.filter(F.col(record_type).isNotNull()).select(f"{record_type}.*")
        for record_type in ("order", "item")
    )
    return prepare_posting(
        books, *map(checkpoint, filter_unprocessed(books, *incoming_dfs))
    )
