"""Streaming aggregation of orders by day and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from tillhouse.schema import ORDERS, struct_of
from tillhouse.session import settings
from tillhouse.sources.journal import Journal, with_upsert_keys
from tillhouse.streaming.deliveries import start_journal_stream, read_parquet_stream

_DAILY_SUMMARY_SCHEMA = struct_of(
    order_date=DateType(),
    status=StringType(),
    order_count=LongType(),
    total_revenue=DecimalType(22, 2),
)
DAILY_REVENUE_SCHEMAS = {
    "days": with_upsert_keys(_DAILY_SUMMARY_SCHEMA, "order_date", "status")
}
_STATE_STORE_PARTITIONS = 4


def stream_status_revenue(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain order counts and revenue by day and status. Read the result with ``read_daily_revenue``.

    There is no watermark because orders count however late they arrive. The state is one row per day and status.
    """
    daily_revenue_df = (
        read_parquet_stream(spark, landing, ORDERS.schema)
        .groupBy("order_date", "status")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
    journal = Journal(spark, output, DAILY_REVENUE_SCHEMAS)
    # A query keeps the config it starts with, and saves one state store per shuffle partition on every micro-batch.
    with settings(
        spark, {"spark.sql.shuffle.partitions": str(_STATE_STORE_PARTITIONS)}
    ):
        return start_journal_stream(
            daily_revenue_df,
            journal,
            lambda _, updates_df: {"days": updates_df},
            every,
            mode="update",
        )


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest daily summary committed by ``stream_status_revenue``."""
    return Journal(spark, output, DAILY_REVENUE_SCHEMAS).read_latest("days")
