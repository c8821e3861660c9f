"""Listing analytics: category summaries, duplicate analysis, cleaning impact and snapshot diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_price
from tillhouse.operators.cleaning import HIGH_RATING, derive_price, fill_missing_values
from tillhouse.operators.components import connected_components, map_to_components
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.frames import single_row_df
from tillhouse.operators.joins import lookup
from tillhouse.operators.medians import grouped_medians, grouped_summaries, value_counts
from tillhouse.schema import LISTING_COLUMNS
from tillhouse.workspace import checkpoint, materialize


def listing_category_summary(listings: DataFrame) -> DataFrame:
    """Summarize cleaned listings by category: product and seller counts, ratings and exact median positive price."""
    filled = fill_missing_values(listings).select(
        "row_ord",
        "product_id",
        "category",
        "seller_name",
        "rating",
        _positive_price().alias("price"),
    )
    products = checkpoint(dedup_keep_first(filled).drop("row_ord", "product_id"))
    summary = products.groupBy("category").agg(
        F.count("*").alias("product_count"),
        F.count_distinct("seller_name").alias("seller_count"),
        F.count_if(F.col("rating") >= HIGH_RATING).alias("high_rated_count"),
        F.avg("rating").alias("mean_rating"),
    )
    medians = grouped_medians(
        value_counts(products, "price", ["category"]), ["category"]
    )
    median_prices = medians.selectExpr("category AS priced", "median AS median_price")
    return summary.join(median_prices, F.expr("category <=> priced"), "left").drop(
        "priced"
    )


def duplicate_listing_conflicts(listings: DataFrame) -> DataFrame:
    """For each duplicated product id, report what would be lost by keeping only its first listing.

    ``versions`` counts the distinct rows, and ``fillable_gaps`` counts the columns that are null in the
    first row but populated in a later one.
    """
    non_null_mask = " + ".join(
        f"IF({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(LISTING_COLUMNS)
    )
    # Group by a SHA-256 hash of the row to keep long descriptions out of the shuffle.
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*LISTING_COLUMNS)), 256))
    normalized_zero_cols = {
        name: F.col(name) + 0.0 for name in ("rating", "initial_price")
    }
    versions = (
        listings.filter("product_id IS NOT NULL")
        .withColumns(normalized_zero_cols)
        .groupBy("product_id", row_hash)
        .agg(
            F.count("*").alias("copies"),
            F.min("row_ord").alias("row_ord"),
            F.min(_positive_price()).alias("price"),
            F.min(F.expr(non_null_mask)).alias("present"),
        )
    )
    products = versions.groupBy("product_id").agg(
        F.sum("copies").alias("copies"),
        F.min("row_ord").alias("kept_row_ord"),
        F.count("*").alias("versions"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.expr(
            "bit_count(bit_or(present) - min_by(present, row_ord)) AS fillable_gaps"
        ),
    )
    return products.filter("copies > 1")


def listing_duplicate_groups(listings: DataFrame) -> DataFrame:
    """Cluster listings of the same product across renames and relistings, using connected components.

    Rows match on product id, or on title and seller after trimming and lowercasing. Each row gets
    its group's lowest ``row_ord`` as ``group_id``, along with the ``group_size``.

    Rows with the same product id form one node, identified by their lowest ``row_ord``. Nodes with the
    same title and seller link only to the lowest node among them, so there are fewer edges than rows
    regardless of group size.
    """
    match_keys = ["title", "seller_name"]
    normalized = listings.select(
        "row_ord",
        "product_id",
        *(F.lower(F.trim(key)).alias(key) for key in match_keys),
    )
    first_rows = normalized.groupBy("product_id").agg(
        F.min("row_ord").alias("first_row")
    )
    with_first_row = lookup(normalized, first_rows, "product_id", "left")
    nodes = materialize(
        with_first_row.select(
            "row_ord", F.coalesce("first_row", "row_ord").alias("node"), *match_keys
        )
    )

    candidates = nodes.filter("title != '' AND seller_name != ''")
    shared_keys = (
        candidates.groupBy(*match_keys)
        .agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
        .filter("lowest != highest")
    )
    components = connected_components(
        lookup(candidates, shared_keys, match_keys).selectExpr(
            "node AS a", "lowest AS b"
        )
    )

    members = materialize(
        map_to_components(
            nodes.selectExpr("row_ord", "node AS component"), "component", components
        )
    )
    groups = members.groupBy("component").agg(
        F.min("row_ord").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, "component").select(
        "row_ord", "group_id", "group_size"
    )


def cleaning_impact(listings: DataFrame) -> DataFrame:
    """Return summary statistics for each numeric column before and after cleaning (``stage`` is raw or cleaned).

    Only finite values are summarized, including the 0 used for an unparseable price. A column with no
    finite values still gets a row.
    """
    numeric_cols = ["rating", "ratings_count", "initial_price", "price"]
    keys = ["stage", "column_name"]
    raw = materialize(
        derive_price(listings).select("row_ord", "product_id", *numeric_cols)
    )
    cleaned = dedup_keep_first(fill_missing_values(raw))
    stages = raw.withColumn("stage", F.lit("raw")).union(
        cleaned.withColumn("stage", F.lit("cleaned"))
    )
    finite_values = stages.unpivot(
        "stage", numeric_cols, "column_name", "number"
    ).filter(F.abs("number") < float("inf"))
    expected_keys = single_row_df(listings.sparkSession).select(
        F.explode(F.lit(["raw", "cleaned"])).alias("stage")
    )
    expected_keys = expected_keys.withColumn(
        "column_name", F.explode(F.lit(numeric_cols))
    )
    summaries = grouped_summaries(value_counts(finite_values, "number", keys), keys)
    return expected_keys.join(summaries, keys, "left").fillna({"value_count": 0})


def diff_collections(old_listings: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Diff two snapshots with one row per product, setting ``outcome`` to new, gone, changed or unchanged.

    Comparisons are null-safe. ``final_price`` is compared by its parsed value, which is also returned
    as ``old_price`` and ``new_price``. ``changed_columns`` lists the columns that differ for a changed product.
    """
    compare_cols = LISTING_COLUMNS[1:]
    old, new = (
        df.withColumn("final_price", parse_price(F.col("final_price"))).select(
            "product_id", F.struct(*compare_cols).alias(side)
        )
        for side, df in (("old", old_listings), ("new", new_listings))
    )
    diff_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        old.join(new, "product_id", "full")
        .withColumn(
            "changes",
            F.expr(
                f"IF(old IS NULL OR new IS NULL, NULL, nullif(concat_ws(',', {diff_sql}), ''))"
            ),
        )
        .selectExpr(
            "product_id",
            "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'gone'"
            " WHEN changes IS NULL THEN 'unchanged' ELSE 'changed' END AS outcome",
            "changes AS changed_columns",
            "old.final_price AS old_price",
            "new.final_price AS new_price",
        )
    )


def _positive_price() -> Column:
    return F.nullif(
        F.greatest(parse_price(F.col("final_price")), F.lit(0.0)), F.lit(0.0)
    )
