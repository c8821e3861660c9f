"""Interval join between the order item stream and the order stream."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType

from tillhouse.schema import ORDER_ITEMS, ORDERS, struct_of
from tillhouse.sources.journal import Journal
from tillhouse.streaming.deliveries import start_journal_stream, read_parquet_stream
from tillhouse.workspace import checkpoint

# Every table stores the row's or item's event time as ``micros``, so a micro-batch can skip rows outside its range.
_ITEM_FIELDS = {"item_row_id": LongType(), "order_id": LongType(), "micros": LongType()}
MATCHING_SCHEMAS = {
    "seen": struct_of(
        is_order=BooleanType(),
        row_id=LongType(),
        order_id=LongType(),
        micros=LongType(),
    ),
    "pairs": struct_of(**_ITEM_FIELDS, order_row_id=LongType(), lag_micros=LongType()),
    "overdue": struct_of(**_ITEM_FIELDS),
    "clock": struct_of(micros=LongType()),
}
_RESULT_COLUMNS = ["item_row_id", "order_row_id", "order_id", "lag_micros"]
_MICROS_PER_MINUTE = 60_000_000


def stream_match_items_to_orders(
    spark: SparkSession,
    orders: str,
    items: str,
    output: str,
    every: str | None = None,
    within_minutes: int = 60,
) -> StreamingQuery:
    """Join the rows landing in ``items`` and ``orders`` on ``order_id`` when sent at most ``within_minutes`` apart.

    Lateness is unbounded, so a watermark would drop matches, and a stream-stream join without one
    would hold every row in executor state. Instead, previously seen rows are stored in Parquet, and
    each micro-batch reads back only the time range it can match.

    An unmatched item is reported as overdue once any row has an event time more than
    ``within_minutes`` after it. Read the result with ``matched_items``.
    """
    orders_df, items_df = (
        read_parquet_stream(spark, landing, table.incoming_schema).select(
            F.lit(table is ORDERS).alias("is_order"),
            "row_id",
            "order_id",
            F.unix_micros("sent_at").alias("micros"),
        )
        for table, landing in ((ORDERS, orders), (ORDER_ITEMS, items))
    )
    match_batch = partial(_build_matches, within_minutes * _MICROS_PER_MINUTE)
    return start_journal_stream(
        orders_df.union(items_df),
        Journal(spark, output, MATCHING_SCHEMAS),
        match_batch,
        every,
    )


def matched_items(spark: SparkSession, output: str) -> DataFrame:
    """Return the committed matches, plus a row with a null ``order_row_id`` for each overdue item still unmatched."""
    journal = Journal(spark, output, MATCHING_SCHEMAS)
    unmatched_df = journal.read("overdue").join(
        journal.read("pairs"), "item_row_id", "left_anti"
    )
    return (
        journal.read("pairs")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .select(_RESULT_COLUMNS)
    )


def report_unmatched_items(
    spark: SparkSession, output: str, sent_before: datetime | None = None
) -> DataFrame:
    """Mark pending items as overdue, optionally only those before ``sent_before``, and return ``matched_items``.

    Use this at the end of a stream, when no later row will advance event time. The stream must be stopped.
    """
    journal = Journal(spark, output, MATCHING_SCHEMAS)
    is_due = (
        F.col("micros") < F.unix_micros(F.lit(sent_before))
        if sent_before
        else F.lit(True)
    )
    journal.commit(
        "unmatched",
        {"overdue": _find_unreported_items(journal, journal.read("seen"), is_due)},
    )
    return matched_items(spark, output)


def _build_matches(
    reach: int, matching: Journal, delivery: DataFrame
) -> dict[str, DataFrame]:
    """Compute the matches with at least one side in this micro-batch, and the newly overdue items."""
    delivery = checkpoint(delivery)
    min_micros, max_micros = delivery.agg(F.min("micros"), F.max("micros")).first()
    if max_micros is None:
        return {}
    event_micros = F.col("micros")
    history_df = matching.read("seen").filter(
        event_micros.between(min_micros - reach, max_micros + reach)
    )
    pairs_df = checkpoint(
        _join_items_to_orders(delivery, history_df.union(delivery), reach).union(
            _join_items_to_orders(history_df, delivery, reach)
        )
    )

    (previous_max_micros,) = (
        matching.read("clock")
        .agg(F.coalesce(F.max("micros"), F.lit(min_micros)))
        .first()
    )
    candidates_df = (
        matching.read("seen")
        .filter(event_micros >= previous_max_micros - reach)
        .union(delivery)
    )
    is_due = (event_micros >= min(previous_max_micros - reach, min_micros)) & (
        event_micros < max(previous_max_micros, max_micros) - reach
    )
    overdue_df = _find_unreported_items(matching, candidates_df, is_due).join(
        pairs_df, "item_row_id", "left_anti"
    )
    return {
        "seen": delivery,
        "pairs": pairs_df,
        "overdue": overdue_df,
        "clock": delivery.selectExpr("max(micros) AS micros"),
    }


def _find_unreported_items(
    matching: Journal, events_df: DataFrame, is_due: Column
) -> DataFrame:
    """Return the items in ``events_df`` that satisfy ``is_due`` and are not yet committed as matched or overdue."""
    reported_df = (
        matching.read("pairs")
        .select(*_ITEM_FIELDS)
        .union(matching.read("overdue"))
        .filter(is_due)
    )
    items_df = (
        events_df.filter("NOT is_order")
        .filter(is_due)
        .selectExpr("row_id AS item_row_id", "order_id", "micros")
    )
    return items_df.join(reported_df, "item_row_id", "left_anti")


def _join_items_to_orders(
    item_source_df: DataFrame, order_source_df: DataFrame, reach: int
) -> DataFrame:
    """Join on ``order_id`` and a time bucket, so duplicates of an order sent far from an item are never compared to it."""
    time_bucket = F.expr(f"micros DIV {max(reach, 1)}")
    items_df = item_source_df.filter("NOT is_order").withColumn("slot", time_bucket)
    orders_df = order_source_df.filter("is_order").withColumn(
        "slot", F.explode(F.sequence(time_bucket - 1, time_bucket + 1))
    )
    return (
        items_df.selectExpr("order_id", "slot", "row_id AS item_row_id", "micros")
        .join(
            orders_df.selectExpr(
                "order_id", "slot", "row_id AS order_row_id", "micros AS sent"
            ),
            ["order_id", "slot"],
        )
        .selectExpr(*_ITEM_FIELDS, "order_row_id", "micros - sent AS lag_micros")
        .filter(F.abs("lag_micros") <= reach)
    )
