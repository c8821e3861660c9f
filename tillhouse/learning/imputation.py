"""Impute missing listing values from similar listings rather than with a single constant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import fold
from tillhouse.operators.joins import lookup
from tillhouse.workspace import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

# Shares at or above this threshold (at most 20 per feature) are scored first. Affects performance only, not results.
LARGE_SHARE = 0.05


def is_held_out(every_nth: int = 5) -> Column:
    """Return whether a listing is in the holdout set used to evaluate predictions."""
    return F.col("row_ord") % every_nth == 0


def predict_ratings(
    training: DataFrame,
    listings: DataFrame,
    factors: Sequence[str] = ("category", "seller_name"),
    prior_weight: float = 3.0,
) -> DataFrame:
    """Add ``predicted_rating``: the mean training rating plus one effect for each factor.

    Each effect is the mean residual after the earlier factors, shrunk towards zero with a pseudo-count
    of ``prior_weight``. A seller with one rating therefore has little effect, and an unseen seller has
    none. The model is applied by joining lookup tables, so it scales to any number of sellers.
    """
    mean = F.lit(training.agg(F.avg("rating")).first()[0]).cast("double")
    training, listings = (
        df.withColumn("predicted_rating", mean) for df in (training, listings)
    )
    predicted = F.col("predicted_rating")
    effect = F.sum(F.col("rating") - predicted) / (F.count("*") + prior_weight)
    for factor in factors:
        effects = training.groupBy(factor).agg(effect.alias("effect"))
        training, listings = _add_effect(training, effects, factor), _add_effect(
            listings, effects, factor
        )
    clamped = F.least(
        F.greatest(predicted, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    return listings.withColumn(
        "predicted_rating", F.when(predicted.isNotNull(), clamped)
    )


def predict_categories(training: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``predicted_category`` by weighted voting over features: title unigrams, title bigrams and price band.

    A feature's vote for a category is the square of that category's share of the training listings with that
    feature, so one discriminative feature outweighs many weak ones. The model is a lookup table, so it scales
    to any number of words and categories. Listings with no known features fall back to the most common category.
    """
    most_common = (
        training.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .first()
    )
    counts = (
        training.select("category", _explode_features())
        .groupBy("clue", "category")
        .agg(F.count("*").alias("listings"))
    )
    # Add one to each feature's total to down-weight rare features.
    totals = counts.groupBy("clue").agg(F.expr("sum(listings) + 1 AS with_clue"))
    shares = lookup(counts, totals, "clue").selectExpr(
        "clue", "category AS vote", "listings / with_clue AS share"
    )
    shares = materialize(shares)
    resolved = materialize(
        _find_decisive_votes(listings.select("row_ord", _explode_features()), shares)
    )
    votes = (
        listings.join(resolved, "row_ord", "left_anti")
        .select("row_ord", _explode_features())
        .join(shares, "clue")
    )
    # Round so that the scores do not depend on floating-point summation order.
    scores = votes.groupBy("row_ord", "vote").agg(
        F.expr("-round(sum(share * share), 9) AS against")
    )
    winners = (
        scores.groupBy("row_ord")
        .agg(F.expr("min(struct(against, vote)).vote AS vote"))
        .unionByName(resolved)
    )
    predicted = F.coalesce("vote", F.lit(most_common and most_common.category)).alias(
        "predicted_category"
    )
    return listings.join(winners, "row_ord", "left").select(
        *listings.columns, predicted
    )


def _find_decisive_votes(features: DataFrame, shares: DataFrame) -> DataFrame:
    """Return ``row_ord`` and ``vote`` where large shares give a category a margin that small shares cannot close."""
    # Collapse each feature's small shares into one row holding their maximum, an upper bound for any category.
    is_large = F.col("share") >= LARGE_SHARE
    flagged = shares.withColumns(
        {"large": is_large, "vote": F.when(is_large, F.col("vote"))}
    )
    collapsed = flagged.groupBy("clue", "large", "vote").agg(
        F.max("share").alias("share")
    )
    scores = (
        lookup(features, collapsed, "clue")
        .groupBy("row_ord", "large", "vote")
        .agg(F.expr("sum(share * share) AS score"))
    )
    rankings = scores.groupBy("row_ord").agg(
        F.expr(
            "sort_array(collect_list(IF(large, struct(score, vote), NULL)), false) AS ranked"
        ),
        F.expr("max(IF(large, 0, score)) AS uncounted"),
    )
    margin = F.expr("get(ranked, 0).score - coalesce(get(ranked, 1).score, 0)")
    # The tolerance excludes margins that rounding could turn into a tie.
    return rankings.filter(margin > F.col("uncounted") + 1e-8).selectExpr(
        "row_ord", "get(ranked, 0).vote AS vote"
    )


def _add_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    adjusted = F.expr("predicted_rating + coalesce(effect, 0)")
    return (
        lookup(df, effects, factor, "left")
        .withColumn("predicted_rating", adjusted)
        .select(*df.columns)
    )


def _explode_features() -> Column:
    """Generate one row for each distinct feature of a listing, in the ``clue`` column."""
    title = F.coalesce(fold(F.col("title")), F.lit(""))
    word_pattern = r"[\p{L}\p{M}\p{N}]++"
    words = F.regexp_extract_all(title, F.lit(word_pattern), 0)
    bigrams = F.regexp_extract_all(
        F.array_join(words, " "), F.lit(r"(?=(\S++ \S++))\S++"), 1
    )
    price_band = F.concat(F.lit("price:"), F.round(F.log2("initial_price")))
    return F.explode(
        F.array_distinct(F.array_compact(F.concat(words, bigrams, F.array(price_band))))
    ).alias("clue")
