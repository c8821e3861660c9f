"""Profiling, cleaning and analysis of the ``listings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, dedup, listings, medians, ordering, profiling
from tillhouse.reporting import report
from tillhouse.schema import LISTING_COLUMNS
from tillhouse.sources.tables import read_listings


def clean_listings(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's first listing, with missing values filled and price, quantity and total amount added."""
    return cleaning.clean_listings(read_listings(spark, location))


def profile_shape(spark: SparkSession, location: str) -> DataFrame:
    """Return the listing column names and types, with row and column counts."""
    return profiling.profile_shape(read_listings(spark, location).drop("row_ord"))


def null_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the missing values in each listing column."""
    return profiling.null_counts(read_listings(spark, location), LISTING_COLUMNS)


def approx_distinct_profile(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct values in each listing column."""
    return profiling.approx_distinct_profile(
        read_listings(spark, location).drop("row_ord")
    )


def head_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the first five listings."""
    return ordering.head_rows(read_listings(spark, location))


def tail_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the last five listings."""
    return ordering.tail_rows(read_listings(spark, location))


def head_and_tail_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the first five and last five listings."""
    return ordering.head_and_tail_rows(read_listings(spark, location))


def agg_median(spark: SparkSession, location: str) -> DataFrame:
    """Compute the exact median rating and the number of rated listings."""
    rating_counts = medians.value_counts(read_listings(spark, location), "rating")
    return medians.agg_median(rating_counts).toDF("median_rating", "rated_rows")


def fill_constants(spark: SparkSession, location: str) -> DataFrame:
    """Fill missing rating counts, sellers and descriptions with default values."""
    return cleaning.fill_constants(read_listings(spark, location))


def fill_median(spark: SparkSession, location: str) -> DataFrame:
    """Impute missing ratings with the median."""
    return cleaning.fill_median(read_listings(spark, location))


def fill_missing_values(spark: SparkSession, location: str) -> DataFrame:
    """Fill missing ratings, rating counts, sellers and descriptions."""
    return cleaning.fill_missing_values(read_listings(spark, location))


def filter_high_rated(spark: SparkSession, location: str) -> DataFrame:
    """Return listings rated 4.0 or higher after imputation, including duplicates, and report the row count."""
    high_rated = cleaning.filter_high_rated(fill_missing_values(spark, location))
    report(f"{high_rated.count()} listings are rated {cleaning.HIGH_RATING} or more.")
    return high_rated


def project_listing_core(spark: SparkSession, location: str) -> DataFrame:
    """Select the six core listing columns, with missing ratings imputed."""
    return cleaning.project_listing_core(fill_median(spark, location))


def duplicate_count(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicate listings, excluding each product's first occurrence."""
    return dedup.duplicate_count(read_listings(spark, location))


def dedup_keep_first(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate listings by product, keeping the first occurrence, and reindex in the original order."""
    deduplicated = dedup.dedup_keep_first(read_listings(spark, location))
    return ordering.reindex_rows(deduplicated).select(
        "row_ord", "row_index", *LISTING_COLUMNS
    )


def reindex_rows(spark: SparkSession, location: str) -> DataFrame:
    """Assign consecutive row indexes to listings, ordered by ``row_ord``."""
    return ordering.reindex_rows(
        read_listings(spark, location).select("row_ord", "product_id")
    )


def parse_price(spark: SparkSession, location: str) -> DataFrame:
    """Return each listing's raw price string and its parsed numeric value."""
    return cleaning.derive_price(
        read_listings(spark, location).select("row_ord", "final_price")
    )


def zero_price_count(spark: SparkSession, location: str) -> DataFrame:
    """Count products whose parsed price is 0, by cause."""
    prices = read_listings(spark, location).select(
        "row_ord", "product_id", "final_price"
    )
    return cleaning.zero_price_count(dedup.dedup_keep_first(prices))


def assign_quantity(spark: SparkSession, location: str) -> DataFrame:
    """Assign a deterministic placeholder quantity to each listing."""
    return cleaning.assign_quantity(
        read_listings(spark, location).select("row_ord", "product_id"), key="row_ord"
    )


def derive_total_amount(spark: SparkSession, location: str) -> DataFrame:
    """Return each listing's price, quantity and total amount (price times quantity)."""
    enriched = cleaning.assign_quantity(
        cleaning.derive_price(read_listings(spark, location)), key="row_ord"
    )
    return cleaning.derive_total_amount(
        enriched.select("row_ord", "product_id", "price", "quantity")
    )


def listing_category_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the cleaned listings by category: products, sellers, ratings and exact median price."""
    return listings.listing_category_summary(read_listings(spark, location))


def duplicate_listing_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find conflicts among a product's duplicate listings, and missing values in the first that a later one could fill."""
    return listings.duplicate_listing_conflicts(read_listings(spark, location))


def listing_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Assign each listing to a duplicate group, linking the same product across renames and relistings."""
    return listings.listing_duplicate_groups(read_listings(spark, location))


def cleaning_impact(spark: SparkSession, location: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of each numeric listing column before and after cleaning."""
    return listings.cleaning_impact(read_listings(spark, location))
