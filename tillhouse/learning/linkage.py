"""Link customer names on the sales sheet to stored customer records.

To avoid pairwise comparison, each side generates a few blocking keys per distinct name, and names are
matched with an equi-join on those keys. Customers who share a name are aggregated to a count, so the
cost stays linear in the number of rows however common a name is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import REVENUE_TYPE, total
from tillhouse.functions.text import fold
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.joins import lookup
from tillhouse.operators.sales import exclude_cancelled
from tillhouse.workspace import checkpoint

# The ways a sheet name can match a customer name, from strongest to weakest.
MATCH_TYPES = ("exact", "reversed", "initial", "typo")


def match_sheet_customers(sheet: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the ``customer_id`` that matches each record's ``customer_name``.

    Case, accents, padding, commas and dots are ignored. The strongest match type (``likeness``) is chosen,
    with ties broken in favour of customers in the record's ``ship_to_city``. ``candidates`` counts the
    customers still tied after that. Unless it is exactly 1, ``customer_id`` is null.
    """
    normalized_columns = {
        "written": _normalize_name(F.col("customer_name")),
        "town": _normalize_name(F.col("ship_to_city")),
    }
    records = checkpoint(sheet.withColumns(normalized_columns))
    mentions = records.filter("written != ''").select("written", "town").distinct()
    name = F.struct(
        _normalize_name(F.col("first_name")).alias("first"),
        _normalize_name(F.col("last_name")).alias("last"),
    )
    name_city_counts = checkpoint(
        customers.groupBy(
            name.alias("name"), _normalize_name(F.col("city")).alias("town")
        ).agg(
            F.count("*").alias("candidates"), F.min("customer_id").alias("customer_id")
        )
    )
    aggs = (
        F.sum("candidates").alias("candidates"),
        F.min("customer_id").alias("customer_id"),
    )
    name_counts = name_city_counts.groupBy("name").agg(*aggs)
    matches = checkpoint(
        _find_candidate_matches(
            mentions.select("written").distinct(), name_counts.select("name")
        )
    )

    same_city_matches = (
        matches.join(name_city_counts, "name")
        .groupBy("written", "town", "strength")
        .agg(*aggs)
    )
    any_city_matches = lookup(
        mentions,
        lookup(matches, name_counts, "name").groupBy("written", "strength").agg(*aggs),
        "written",
    )
    candidates = same_city_matches.withColumn("moved", F.lit(False)).unionByName(
        any_city_matches.withColumn("moved", F.lit(True))
    )
    best_matches = dedup_keep_first(
        candidates, ["written", "town"], F.struct("strength", "moved")
    )
    return lookup(records, best_matches, ["written", "town"], "left").select(
        *sheet.columns,
        F.expr("IF(candidates = 1, customer_id, NULL) AS customer_id"),
        F.get(F.lit(list(MATCH_TYPES)), "strength").alias("likeness"),
        F.zeroifnull("candidates").alias("candidates"),
    )


def sales_by_state_and_source(
    linked: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate buyer counts and revenue by state, for the linked sheet and for non-cancelled orders.

    Sales with no matching customer are reported under a null state, so that both revenue totals reconcile.
    """
    sheet_sales = linked.groupBy("customer_id").agg(
        F.zeroifnull(F.sum("net_amount")).alias("sheet_revenue")
    )
    shop_sales = (
        exclude_cancelled(orders)
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("shop_revenue"))
    )
    return (
        sheet_sales.join(shop_sales, "customer_id", "full")
        .join(customers, "customer_id", "left")
        .groupBy("state")
        .agg(
            F.expr(
                "count_if(customer_id IS NOT NULL AND sheet_revenue IS NOT NULL) AS sheet_buyers"
            ),
            F.expr("count(shop_revenue) AS shop_buyers"),
            F.expr("count(sheet_revenue, shop_revenue) AS buyers_in_both"),
            F.zeroifnull(F.sum("sheet_revenue")).alias("sheet_revenue"),
            total(F.col("shop_revenue"), REVENUE_TYPE).alias("shop_revenue"),
        )
    )


def _find_candidate_matches(
    sheet_names: DataFrame, customer_names: DataFrame
) -> DataFrame:
    """Return candidate customer names for each sheet name, with the index into ``MATCH_TYPES`` as ``strength``."""
    first = F.col("name.first")
    last = F.col("name.last")
    full_name = _concat_names(first, last)
    variants = F.array(
        full_name,
        _concat_names(last, first),
        _concat_names(F.substring(first, 1, 1), last),
    )
    variant_matches = customer_names.select(
        "name", F.posexplode(variants).alias("strength", "written")
    ).join(sheet_names, "written")

    # Two strings are a typo match if they become equal after deleting a character from one of them, or
    # one character from each at the same or adjacent positions.
    without_exact_match = sheet_names.join(
        variant_matches.filter("strength = 0"), "written", "left_anti"
    )
    typo_matches = (
        _explode_deletion_variants(without_exact_match, F.col("written"), "written_at")
        .join(
            _explode_deletion_variants(customer_names, full_name, "stored_at"),
            "remainder",
        )
        .filter("written_at = 0 OR stored_at = 0 OR abs(written_at - stored_at) <= 1")
        .select("written", "name", F.lit(MATCH_TYPES.index("typo")).alias("strength"))
    )
    return (
        variant_matches.unionByName(typo_matches)
        .groupBy("written", "name")
        .agg(F.min("strength").alias("strength"))
    )


def _explode_deletion_variants(
    df: DataFrame, text: Column, position_col: str
) -> DataFrame:
    """Generate one row per single-character deletion as ``remainder``, plus the unchanged text at position 0."""
    exploded = df.withColumn("whole", text).withColumn(
        position_col, F.expr("explode(sequence(0, length(whole)))")
    )
    remainder = F.expr(
        f"left(whole, {position_col} - 1) || substr(whole, {position_col} + 1)"
    )
    return exploded.withColumn("remainder", remainder).drop("whole")


def _normalize_name(text: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            F.coalesce(fold(text), F.lit("")), r"[\p{IsWhite_Space},.]+", " "
        )
    )


def _concat_names(left: Column, right: Column) -> Column:
    return F.trim(F.concat_ws(" ", left, right))
