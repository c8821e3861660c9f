"""Clean product listings: impute missing values, deduplicate products, parse prices and derive amounts.

Each step passes unrelated columns through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tillhouse.functions.parsing import parse_price, read_price
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.medians import exact_median, value_counts

# Defaults for missing rating counts, sellers and descriptions.
FILL_VALUES = {
    "ratings_count": 0,
    "seller_name": "Unknown Seller",
    "product_description": "No description available",
}
# Columns needed by most listing analyses.
CORE_COLUMNS = (
    "product_id",
    "title",
    "rating",
    "initial_price",
    "final_price",
    "category",
)
# Columns added during cleaning.
DERIVED_TYPES = {
    "price": DoubleType(),
    "quantity": LongType(),
    "total_amount": DoubleType(),
}
HIGH_RATING = 4.0
QUANTITY_SEED = 42


def fill_constants(
    df: DataFrame, values: Mapping[str, object] = FILL_VALUES
) -> DataFrame:
    """Fill nulls in the given columns, skipping any not in ``df``. Empty strings are not treated as missing."""
    fill_values = {name: value for name, value in values.items() if name in df.columns}
    return df.fillna(fill_values) if fill_values else df


def fill_median(df: DataFrame, column: str = "rating") -> DataFrame:
    """Impute missing values with the column's exact median. If all values are missing, they remain missing."""
    return fill_number(df, column, exact_median(value_counts(df, column)))


def fill_number(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Replace null and NaN with ``value``. The column is widened to double to preserve fractional fill values."""
    fill_value = F.lit(value).cast("double")
    return df.withColumn(column, F.nanvl(F.coalesce(column, fill_value), fill_value))


def fill_missing_values(listings: DataFrame) -> DataFrame:
    """Fill missing ratings with the median, and missing counts, sellers and descriptions with constants."""
    return fill_constants(fill_median(listings))


def filter_high_rated(
    listings: DataFrame, min_rating: float = HIGH_RATING
) -> DataFrame:
    """Return the listings rated ``min_rating`` or higher."""
    return listings.filter((F.col("rating") >= min_rating) & ~F.isnan("rating"))


def project_listing_core(listings: DataFrame) -> DataFrame:
    """Select the six core listing columns."""
    return listings.select(*CORE_COLUMNS)


def derive_price(listings: DataFrame) -> DataFrame:
    """Add a numeric ``price`` parsed from ``final_price``, defaulting to 0."""
    return listings.withColumn("price", parse_price(F.col("final_price")))


def assign_quantity(
    df: DataFrame,
    key: str = "product_id",
    seed: int = QUANTITY_SEED,
    low: int = 1,
    high: int = 5,
) -> DataFrame:
    """Add a synthetic ``quantity`` sampled uniformly from ``low`` to ``high``, since listings have no real one.

    The value is derived from a hash of the seed and the key. Unlike ``rand``, it is deterministic
    across partitionings, task retries and any engine that supports MD5.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), key))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return df.withColumn("quantity", hash_value % (high - low + 1) + low)


def derive_total_amount(df: DataFrame) -> DataFrame:
    """Add ``total_amount`` as price times quantity, without rounding."""
    return df.withColumn("total_amount", F.col("price") * F.col("quantity"))


def price_products(
    listings: DataFrame, seed: int = QUANTITY_SEED, order: str | Column = "row_ord"
) -> DataFrame:
    """Deduplicate by product, keeping the first listing, and add price, quantity and total amount."""
    return derive_total_amount(
        assign_quantity(
            derive_price(dedup_keep_first(listings, order=order)), seed=seed
        )
    )


def clean_listings(listings: DataFrame, seed: int = QUANTITY_SEED) -> DataFrame:
    """Run all cleaning steps. The median rating is computed before deduplication, so duplicates affect it."""
    return price_products(fill_missing_values(listings), seed)


def zero_price_count(listings: DataFrame) -> DataFrame:
    """Return one row counting the listings whose derived price is 0, in total and by cause."""
    prices = listings.select(
        F.isnull("final_price").alias("missing"),
        read_price(F.col("final_price")).alias("number"),
    )
    return prices.selectExpr(
        "count_if(coalesce(number, 0) = 0) AS zero_prices",
        "count_if(missing) AS missing_prices",
        "count_if(number IS NULL AND NOT missing) AS unreadable_prices",
        "count_if(number = 0) AS true_zeros",
    )
