"""Model predictions, returned with the actual values where available for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.sheets import read_sheet, normalize_column_names
from tillhouse.learning import (
    cancellations,
    demand,
    imputation,
    linkage,
    recommendations,
    segments,
)
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.sources.archives import SHEET_FILES, unpack_archive
from tillhouse.sources.tables import read_tables, read_listings, read_stored
from tillhouse.workspace import checkpoint


def learn_missing_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Predict ratings for unrated products and for a 20% holdout of rated products."""
    predictions = imputation.predict_ratings(
        *_split_products(spark, location, "rating", "category", "seller_name")
    )
    return predictions.selectExpr(
        "row_ord", "rating AS actual_rating", "predicted_rating"
    )


def learn_missing_categories(spark: SparkSession, location: str) -> DataFrame:
    """Predict categories for uncategorized products and for a 20% holdout of categorized products."""
    predictions = imputation.predict_categories(
        *_split_products(spark, location, "category", "title", "initial_price")
    )
    return predictions.selectExpr(
        "row_ord", "category AS actual_category", "predicted_category"
    )


def predict_cancellations(spark: SparkSession, location: str) -> DataFrame:
    """Predict cancellation risk for orders from October 2024 onward, training on earlier orders."""
    return cancellations.predict_cancellations(
        *read_tables(spark, location, ORDERS, CUSTOMERS)
    )


def forecast_category_demand(spark: SparkSession, location: str) -> DataFrame:
    """Forecast daily units per category for the latest four weeks, training on earlier data."""
    return demand.forecast_category_demand(
        *read_tables(spark, location, ORDERS, ORDER_ITEMS, PRODUCTS)
    )


def segment_customers(spark: SparkSession, location: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_stored(spark, location, ORDERS))


def recommend_products(spark: SparkSession, location: str) -> DataFrame:
    """Recommend five in-stock products per customer, excluding those they have already bought."""
    return recommendations.recommend_products(
        *read_tables(spark, location, ORDERS, ORDER_ITEMS, PRODUCTS)
    )


def match_sheet_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return every sales sheet record with the stored customer matched by name."""
    sheet = normalize_column_names(
        read_sheet(spark, unpack_archive(spark, location, SHEET_FILES))
    )
    return linkage.match_sheet_customers(sheet, read_stored(spark, location, CUSTOMERS))


def sales_by_state_and_source(spark: SparkSession, location: str) -> DataFrame:
    """Compare buyers and revenue per state between the sales sheet and the stored orders."""
    linked = match_sheet_customers(spark, location)
    return linkage.sales_by_state_and_source(
        linked, *read_tables(spark, location, ORDERS, CUSTOMERS)
    )


def _split_products(
    spark: SparkSession, location: str, target: str, *features: str
) -> tuple[DataFrame, DataFrame]:
    """Keep each product's first listing and split the rows into training and prediction sets for ``target``."""
    listings = read_listings(spark, location).select(
        "row_ord", "product_id", target, *features
    )
    products = checkpoint(dedup_keep_first(listings))
    needs_prediction = F.isnull(target) | imputation.is_held_out()
    return products.filter(~needs_prediction), products.filter(needs_prediction)
