"""Exact medians, computed from value counts so that only distinct values are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_preceding_totals
from tillhouse.workspace import checkpoint

# Maximum number of distinct values for which Spark's in-memory percentile is used.
LOW_CARDINALITY_THRESHOLD = 2_000


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys``, each distinct ``value`` and its frequency as ``copies``, excluding nulls and NaNs."""
    values = df.select(*keys, F.col(column).cast("double").alias("value"))
    non_missing = values.filter("value IS NOT NULL AND NOT isnan(value)")
    return non_missing.groupBy(*keys, "value").agg(F.count("*").alias("copies"))


def agg_median(
    counts: DataFrame, few_values: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Return a single row with the ``median`` (null if empty) and ``size`` of ungrouped ``value_counts``.

    A low-cardinality column, such as a rating, is aggregated in a single task. Above ``few_values``
    distinct values, distributed ranking is used instead.
    """
    counts = checkpoint(counts)
    if counts.count() > few_values:
        return grouped_medians(counts, [])
    return counts.selectExpr(
        "percentile(value, 0.5, copies) AS median", "coalesce(sum(copies), 0) AS size"
    )


def exact_median(
    counts: DataFrame, few_values: int = LOW_CARDINALITY_THRESHOLD
) -> float | None:
    """Return the same median as ``agg_median``, as a scalar. Tries the single-task path first to save a pass."""
    cardinality, median = (
        counts.limit(few_values + 1)
        .selectExpr("count(*)", "percentile(value, 0.5, copies)")
        .first()
    )
    return (
        median
        if cardinality <= few_values
        else grouped_medians(counts, []).first().median
    )


def grouped_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``median`` and ``size`` for each group of ``value_counts``, at any cardinality."""
    counts = checkpoint(
        counts.select(F.struct(*keys, F.lit(0)).alias("group"), "value", "copies")
    )
    sizes = counts.groupBy("group").agg(F.sum("copies").alias("size"))
    ranked = lookup(
        with_preceding_totals(counts, ["group"], ["value"], {"below": F.col("copies")}),
        sizes,
        "group",
    )
    # Select the value whose rank range spans the group's midpoint, or both values if it falls between two.
    middle_values = ranked.filter("size BETWEEN 2 * below AND 2 * (below + copies)")
    grouped = middle_values.groupBy(*(f"group.{key}" for key in keys))
    return grouped.agg(F.avg("value").alias("median"), F.max("size").alias("size"))


def grouped_summaries(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per group of ``value_counts``.

    A quartile that falls between two values is interpolated linearly. Keys must not be null.
    """
    counts = checkpoint(counts)
    totals = counts.groupBy(*keys).agg(
        F.expr("sum(copies) size"), F.expr("sum(value * copies) / sum(copies) mean")
    )
    ranked = lookup(
        with_preceding_totals(counts, keys, ["value"], {"below": F.col("copies")}),
        totals,
        list(keys),
    )

    def compute_quartile(quartile: int) -> Column:
        scaled_rank = f"(size - 1) * {quartile}"
        lower, upper = (
            f"max(IF(below <= ({scaled_rank} + {offset}) DIV 4, value, NULL))"
            for offset in (0, 3)
        )
        return F.expr(
            f"{lower} + max({scaled_rank} % 4) / 4 * ({upper} - {lower}) AS p{25 * quartile}"
        )

    return ranked.groupBy(*keys).agg(
        F.expr("max(size) AS value_count"),
        F.expr("max(mean) AS mean_value"),
        F.expr(
            "sqrt(try_divide(sum(copies * pow(value - mean, 2)), max(size) - 1)) AS std_dev"
        ),
        F.expr("min(value) AS min_value"),
        *map(compute_quartile, (1, 2, 3)),
        F.expr("max(value) AS max_value"),
    )
