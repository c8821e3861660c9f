"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sales import exclude_cancelled
from tillhouse.workspace import checkpoint

_RFM_COLUMNS = ("recency_days", "order_count", "total_spent")


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Compute each customer's RFM metrics from non-cancelled orders and assign a k-means ``segment``.

    The metrics are log-transformed and standardised before clustering, so that a few outliers neither
    dominate the scale nor form clusters of their own.
    """
    last_day = orders.agg(F.max("order_date")).scalar()
    rfm = checkpoint(
        exclude_cancelled(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("latest"),
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("total_spent"),
        )
        .select(
            "customer_id",
            F.datediff(last_day, "latest").alias("recency_days"),
            "order_count",
            "total_spent",
        )
    )
    log_metrics = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    moments = (
        F.count("*"),
        F.array(*map(F.avg, log_metrics)),
        F.array(*map(F.stddev_pop, log_metrics)),
    )
    num_customers, means, stddevs = rfm.agg(*moments).first()
    if not num_customers:
        return rfm.withColumn("segment", F.lit(0))
    scaled = F.array(
        *(
            (value - mean) / (stddev or 1.0)
            for value, mean, stddev in zip(log_metrics, means, stddevs)
        )
    )
    features = rfm.withColumn("features", array_to_vector(scaled))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")
