"""Predict which orders are likely to be cancelled."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import fold
from tillhouse.schema import CANCELLED
from tillhouse.workspace import checkpoint

_FEATURES = ["log_amount", "membership", "region", "tenure_months"]


def predict_cancellations(
    orders: DataFrame, customers: DataFrame, cutoff_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on orders before ``cutoff_date`` and predict ``cancel_risk`` for orders on or after it.

    The model is a logistic regression on the order amount and the customer's membership, state
    and tenure. The features are coarsely binned, so the training set aggregates to a table of counts
    and the optimiser iterates without rescanning the orders.
    """
    customer_features = customers.select(
        "customer_id",
        "join_date",
        F.col("is_premium").cast("string").alias("membership"),
        fold(F.trim("state")).alias("region"),
    )
    features = orders.join(customer_features, "customer_id", "left").withColumns(
        {
            "was_cancelled": F.col("status") == CANCELLED,
            "log_amount": F.expr("rint(4 * log1p(greatest(total_amount, 0))) / 4"),
            "tenure_months": F.expr(
                "string(least(greatest(datediff(order_date, join_date), 0) DIV 30, 3))"
            ),
        }
    )
    should_score = F.col("order_date") >= cutoff_date
    label = F.col("was_cancelled").cast("double").alias("label")
    counts = checkpoint(
        features.filter(~should_score).groupBy(*_FEATURES, label).count()
    )
    if counts.isEmpty():
        return features.filter(should_score).select(
            "order_id", "was_cancelled", F.lit(0.5).alias("cancel_risk")
        )

    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=2**12)
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        hasher.transform(counts)
    )
    scored = model.transform(hasher.transform(features.filter(should_score)))
    return scored.select(
        "order_id",
        "was_cancelled",
        vector_to_array("probability")[1].alias("cancel_risk"),
    )
