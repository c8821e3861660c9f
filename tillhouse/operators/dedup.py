"""Deduplication by key. All functions treat null keys as equal."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import column_named


def dedup_keep_first(
    rows: DataFrame,
    keys: Sequence[str] = ("product_id",),
    order: str | Column = "row_ord",
) -> DataFrame:
    """Keep the row with the lowest ``order`` for each key. ``dropDuplicates`` would keep an arbitrary row."""
    return _pick_row(rows, keys, order, F.min_by)


def dedup_keep_last(
    rows: DataFrame, keys: Sequence[str], order: str | Column
) -> DataFrame:
    """Keep the row with the highest ``order`` for each key."""
    return _pick_row(rows, keys, order, F.max_by)


def duplicate_count(
    rows: DataFrame, keys: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Return a single row with the number of duplicates, excluding the first occurrence of each key."""
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("copies"))
    return key_counts.agg(
        F.zeroifnull(F.sum(F.col("copies") - 1)).alias("duplicate_count")
    )


def _pick_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: str | Column,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Select one row per key. Partial aggregation shuffles one row per key and task, regardless of duplicates."""
    columns = [column_named(name) for name in rows.columns]
    non_key_cols = [
        column for name, column in zip(rows.columns, columns) if name not in keys
    ]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*non_key_cols), order).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*columns)
