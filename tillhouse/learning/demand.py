"""Forecast daily demand per category for inventory planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import single_row_df
from tillhouse.operators.sales import exclude_cancelled
from tillhouse.workspace import checkpoint


def forecast_category_demand(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    test_days: int = 28,
    half_life_days: float = 112,
) -> DataFrame:
    """Return daily forecast and actual units per category for the last ``test_days``, training on earlier days.

    Each forecast is the shop-wide mean demand for that weekday times the category's share of demand.
    Both are exponentially weighted with a half-life of ``half_life_days``: short enough to track
    growth, long enough to smooth out a holiday spike. Pooling weekly seasonality across categories
    keeps the forecasts stable for low-volume categories.
    """
    first_day, last_day = map(
        F.lit, orders.agg(F.min("order_date"), F.max("order_date")).first()
    )
    demand = checkpoint(
        items.join(products.select("product_id", "category"), "product_id")
        .join(exclude_cancelled(orders), "order_id")
        .groupBy("category", F.datediff(last_day, "order_date").alias("days_ago"))
        .agg(F.sum("quantity").alias("units"))
    )
    days_ago = F.col("days_ago")
    weight = F.pow(0.5, days_ago / half_life_days)
    weekday = (days_ago % 7).alias("weekday")
    history = demand.filter(days_ago >= test_days)
    weighted_units = F.sum(F.col("units") * weight)

    # Sum the weights over a full calendar rather than the sales history, so that days with no sales count too.
    calendar = single_row_df(orders.sparkSession).select(
        _explode_days_ago(F.datediff(last_day, first_day))
    )
    weekday_weights = (
        calendar.filter(days_ago >= test_days)
        .groupBy(weekday)
        .agg(F.sum(weight).alias("days"))
    )
    weekday_demand = (
        history.groupBy(weekday)
        .agg(weighted_units.alias("sold"))
        .join(weekday_weights, "weekday")
    )
    share = F.try_divide(weighted_units, history.agg(weighted_units).scalar())
    category_shares = history.groupBy("category").agg(share.alias("share"))

    return (
        products.select("category")
        .distinct()
        .select("category", _explode_days_ago(F.lit(test_days - 1)))
        .select("*", weekday)
        .join(demand, ["category", "days_ago"], "left")
        .join(category_shares, "category", "left")
        .join(weekday_demand, "weekday", "left")
        .select(
            "category",
            F.date_sub(last_day, "days_ago").alias("demand_date"),
            F.zeroifnull("units").alias("actual_units"),
            F.expr("greatest(sold / days * share, 0D) AS forecast_units"),
        )
    )


def _explode_days_ago(max_days_ago: Column) -> Column:
    """Generate one row for each ``days_ago`` from 0 to ``max_days_ago``, inclusive."""
    return F.explode(F.sequence(F.lit(0), max_days_ago)).alias("days_ago")
