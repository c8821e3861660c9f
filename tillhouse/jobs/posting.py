"""Post order transactions to the ledger, a journal of changes to the shop's tables.

The ledger references its base tables by path without copying them, so they must not be modified.
Each step appends the committed orders and items, new versions of the products whose stock decreased,
the outcome of each transaction, the rejection reasons, and the IDs of the incoming rows it processed.
These IDs track progress, so no row is processed twice. A row that arrives after its transaction
has an outcome cannot change it, and is rejected as a ``late_row``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType

from tillhouse.operators.constraints import VIOLATION
from tillhouse.operators.joins import (
    prefilter_by_keys,
    with_shuffle_hint,
    with_shuffle_hint_if_large,
)
from tillhouse.operators.ordering import range_bucket
from tillhouse.operators.posting import post_transactions
from tillhouse.schema import ORDER_ITEMS, ORDERS, PRODUCTS, ShopTables, struct_of
from tillhouse.sources import folders
from tillhouse.sources.journal import Journal, with_upsert_keys
from tillhouse.sources.tables import read_incoming, read_shop, write_tables
from tillhouse.workspace import checkpoint

LEDGER_SCHEMAS = {
    PRODUCTS.name: with_upsert_keys(PRODUCTS.schema, PRODUCTS.key.name),
    ORDERS.name: ORDERS.schema.add("batch_id", LongType()),
    ORDER_ITEMS.name: ORDER_ITEMS.schema.add("batch_id", LongType()),
    "transactions": struct_of(
        batch_id=LongType(),
        order_rows=LongType(),
        item_rows=LongType(),
        committed=BooleanType(),
    ),
    "rejections": VIOLATION,
    "judged_rows": struct_of(table_name=StringType(), row_id=LongType()),
}
OPENING, POSTING = "opening", "posting"
LATE_ROW = "late_row"

_STORED_AT = "_stored_at"


def post_orders(
    spark: SparkSession,
    source: str,
    output: str,
    steps: int = 1,
    as_of: date | None = None,
) -> Journal:
    """Post unprocessed incoming transactions to the ledger at ``output``.

    They are written in ``steps`` commits, so an interruption loses at most one step's work. The result is
    the same for any number of steps, interruptions and restarts.
    """
    ledger = open_ledger(spark, source, output)
    for orders, items in get_pending_transactions(ledger, source, steps):
        ledger.commit(POSTING, prepare_posting(ledger, orders, items, as_of))
    return ledger


def open_ledger(spark: SparkSession, source: str, output: str) -> Journal:
    """Open the ledger at ``output``, initialising it from the base tables at ``source`` if it does not exist."""
    folders.require_source_outside_output(spark, source, output)
    ledger = Journal(spark, output, LEDGER_SCHEMAS)
    if not ledger.labels:
        folders.write_text(
            spark, f"{output}/{_STORED_AT}", folders.qualify_path(spark, source)
        )
        ledger.commit(OPENING, {})
    return ledger


def get_pending_transactions(
    ledger: Journal, source: str, steps: int = 1
) -> list[tuple[DataFrame, DataFrame]]:
    """Return the unprocessed incoming orders and items, split into ``steps`` ascending ``batch_id`` ranges."""
    orders, items = filter_unprocessed(
        ledger,
        *(
            read_incoming(ledger.spark, source, table)
            for table in (ORDERS, ORDER_ITEMS)
        ),
    )
    if ledger.folders("judged_rows"):
        orders, items = checkpoint(orders), checkpoint(items)
    row_ids = _select_row_ids(orders, items)
    if row_ids.isEmpty():
        return []
    bucket = range_bucket(row_ids, "batch_id", steps)
    return [
        (orders.filter(bucket == step), items.filter(bucket == step))
        for step in range(steps)
    ]


def filter_unprocessed(
    ledger: Journal, orders: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop the incoming rows that the ledger has already processed."""
    processed = _read_existing_rows(
        ledger,
        "judged_rows",
        _select_row_ids(orders, items).select("table_name", "row_id"),
    )
    return tuple(
        df.join(
            processed.filter(F.col("table_name") == table.name), "row_id", "left_anti"
        )
        for table, df in ((ORDERS, orders), (ORDER_ITEMS, items))
    )


def prepare_posting(
    ledger: Journal, orders: DataFrame, items: DataFrame, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Validate the incoming rows and return the rows to append to each ledger table, without committing them.

    The tables are written concurrently, so late rows are split out once here rather than by each write.
    """
    row_ids = _select_row_ids(orders, items)
    prior_transactions = _read_existing_rows(
        ledger, "transactions", row_ids.select("batch_id")
    )
    late_rows = row_ids.join(prior_transactions, "batch_id", "left_semi").selectExpr(
        "*",
        f"'{LATE_ROW}' AS rule",
        "'batch_id' AS column_name",
        "string(batch_id) AS value_text",
    )
    if ledger.folders("transactions"):
        late_rows = checkpoint(late_rows)
        if not late_rows.isEmpty():
            orders, items = (
                checkpoint(df.join(prior_transactions, "batch_id", "left_anti"))
                for df in (orders, items)
            )
    posting = post_transactions(
        get_shop_snapshot(ledger, items.select("product_id")), orders, items, as_of
    )
    return posting._asdict() | {
        "rejections": posting.rejections.unionByName(late_rows),
        "judged_rows": row_ids,
    }


def get_shop_snapshot(
    ledger: Journal, product_ids: DataFrame | None = None
) -> ShopTables:
    """Return the four shop tables as of the last commit. If ``product_ids`` is given, other products may be stale."""
    shop = read_shop(
        ledger.spark, folders.read_text(ledger.spark, f"{ledger.location}/{_STORED_AT}")
    )
    for table in (ORDERS, ORDER_ITEMS):
        shop[table] = shop[table].union(ledger.read(table.name).select(*table.columns))
    if ledger.folders(PRODUCTS.name):
        updated = ledger.read_latest(PRODUCTS.name, product_ids)
        unchanged = shop[PRODUCTS].join(
            with_shuffle_hint_if_large(updated), PRODUCTS.key.name, "left_anti"
        )
        shop[PRODUCTS] = unchanged.union(updated)
    return shop


def export_books(spark: SparkSession, source: str, output: str) -> None:
    """Export the current snapshot of the ledger at ``source`` as plain tables that any other job can read."""
    ledger = Journal(spark, source, LEDGER_SCHEMAS)
    if not ledger.labels:
        raise FileNotFoundError(f"There are no books in {source}.")
    for location in (source, folders.read_text(spark, f"{source}/{_STORED_AT}")):
        folders.require_source_outside_output(spark, location, output)
    write_tables(
        {table.stored_name: df for table, df in get_shop_snapshot(ledger).items()},
        output,
    )


def _select_row_ids(orders: DataFrame, items: DataFrame) -> DataFrame:
    order_rows = orders.selectExpr(
        f"'{ORDERS.name}' AS table_name", "batch_id", "row_id"
    )
    return order_rows.union(
        items.selectExpr(f"'{ORDER_ITEMS.name}'", "batch_id", "row_id")
    )


def _read_existing_rows(ledger: Journal, table: str, keys: DataFrame) -> DataFrame:
    return (
        with_shuffle_hint(prefilter_by_keys(ledger.read(table), keys))
        if ledger.folders(table)
        else ledger.read(table)
    )
