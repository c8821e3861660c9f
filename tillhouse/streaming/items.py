"""Streaming jobs that validate order items and raise alerts when demand exceeds stock."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType

from tillhouse.operators.conform import conform_schema
from tillhouse.operators.constraints import (
    BAD_TYPE,
    FAILED_CHECK,
    NULL_VALUE,
    violates_row_rule,
)
from tillhouse.operators.ordering import with_preceding_totals
from tillhouse.schema import ORDER_ITEMS, PRODUCTS, struct_of
from tillhouse.sources.journal import Journal, with_upsert_keys
from tillhouse.sources.tables import read_stored
from tillhouse.streaming.deliveries import start_journal_stream, read_parquet_stream
from tillhouse.workspace import checkpoint

VALID = "valid"
UNKNOWN_PRODUCT = "unknown_product"

VALIDATED_ITEMS_SCHEMAS = {
    "valid": ORDER_ITEMS.schema.add("row_id", LongType()).add("batch_id", LongType()),
    "quarantine": ORDER_ITEMS.incoming_schema.add("verdict", StringType()),
}

STOCK_ALERT_SCHEMAS = {
    "demand": with_upsert_keys(
        struct_of(product_id=LongType(), demand=LongType()), "product_id"
    ),
    "alerts": struct_of(
        product_id=LongType(),
        stock_qty=IntegerType(),
        row_id=LongType(),
        demand_at_alert=LongType(),
    ),
}


def stream_validate_items(
    spark: SparkSession,
    landing: str,
    source: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Validate each incoming item against row-level rules and the products table at ``source``.

    Valid rows are written to ``valid`` with their declared types. Invalid rows are written to
    ``quarantine`` with their raw values and the first violated rule in ``verdict``.
    """
    products_df = read_stored(spark, source, PRODUCTS).select(
        "product_id", F.lit(VALID).alias("if_sound")
    )
    violations = [
        F.when(violates_row_rule(ORDER_ITEMS, [rule]), rule)
        for rule in (NULL_VALUE, BAD_TYPE, FAILED_CHECK)
    ]
    verdict_col = F.coalesce(*violations, "if_sound", F.lit(UNKNOWN_PRODUCT))

    def validate_batch(_: Journal, delivery: DataFrame) -> dict[str, DataFrame]:
        validated_df = checkpoint(
            delivery.join(products_df, "product_id", "left").withColumn(
                "verdict", verdict_col
            )
        )
        is_valid = F.col("verdict") == VALID
        quarantine_df = validated_df.filter(~is_valid).select(
            "row_id", "batch_id", "sent_at", "sent.*", "verdict"
        )
        return {"valid": validated_df.filter(is_valid), "quarantine": quarantine_df}

    items_df = conform_schema(
        read_parquet_stream(spark, landing, ORDER_ITEMS.incoming_schema), ORDER_ITEMS
    )
    return start_journal_stream(
        items_df, Journal(spark, output, VALIDATED_ITEMS_SCHEMAS), validate_batch, every
    )


def stream_stock_alerts(
    spark: SparkSession,
    landing: str,
    source: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Emit one alert per product, on the first item where cumulative demand exceeds its stock at ``source``.

    Items must arrive in ascending ``row_id`` order. Running totals are stored in a table because
    per-key streaming state would cause skew, routing every item for a hot product through one task.
    """
    stock = read_stored(spark, source, PRODUCTS).select("product_id", "stock_qty")
    items_df = conform_schema(
        read_parquet_stream(spark, landing, ORDER_ITEMS.incoming_schema), ORDER_ITEMS
    )
    quantities_df = items_df.filter("quantity > 0").select(
        "row_id", "product_id", "quantity"
    )
    return start_journal_stream(
        quantities_df,
        Journal(spark, output, STOCK_ALERT_SCHEMAS),
        partial(_build_stock_alerts, stock),
        every,
    )


def _build_stock_alerts(
    stock: DataFrame, watch: Journal, delivery: DataFrame
) -> dict[str, DataFrame]:
    """Compute demand and alerts, aggregating first to sort only the items of products newly over their stock."""
    previous_demand_df = watch.read_latest(
        "demand", delivery.select("product_id")
    ).withColumnRenamed("demand", "earlier")
    demand_df = checkpoint(
        delivery.groupBy("product_id")
        .agg(F.sum("quantity").alias("delivered"))
        .join(stock, "product_id")
        .join(previous_demand_df, "product_id", "left")
        .selectExpr(
            "product_id",
            "stock_qty",
            "coalesce(earlier, 0) AS earlier",
            "coalesce(earlier, 0) + delivered AS demand",
            "(earlier > stock_qty) IS TRUE AS alerted",
        )
    )
    stockout_items_df = checkpoint(
        delivery.join(
            demand_df.filter("demand > stock_qty AND NOT alerted"), "product_id"
        )
    )
    alerts_df = (
        with_preceding_totals(
            stockout_items_df, ["product_id"], ["row_id"], {"before": F.col("quantity")}
        )
        .filter("earlier + before + quantity > stock_qty")
        .groupBy("product_id", "stock_qty")
        .agg(
            F.min("row_id").alias("row_id"),
            F.expr("min(earlier + before + quantity) AS demand_at_alert"),
        )
    )
    return {"demand": demand_df, "alerts": alerts_df}
