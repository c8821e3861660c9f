"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
shuffle, and never on the nullable side of an outer join. Plain joins between tables qualify. These
helpers rewrite the two common cases that do not. Broadcast decisions are left to Spark's size
estimates, except where file size is a poor indicator of a table's in-memory size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.workspace import get_shuffle_partitions

# Row limit for explicitly broadcasting a few narrow columns, checked against an actual count.
BROADCAST_ROWS = 1_000_000


def lookup(
    df: DataFrame, agg_df: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a DataFrame aggregated by the join key.

    ``agg_df`` is already partitioned by that key, so Spark would skip its shuffle and AQE could not
    split the skewed partition. ``coalesce`` discards the known partitioning without moving rows, which
    forces a shuffle of ``agg_df``, the smaller side, and enables skew handling.
    """
    return df.join(agg_df.coalesce(get_shuffle_partitions(df.sparkSession)), on, how)


def skewed_left_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Left join to a skewed right side by unioning the inner join with the unmatched left rows."""
    unmatched = left.join(right.select(join_key).distinct(), join_key, "left_anti")
    return left.join(right, join_key).unionByName(unmatched, allowMissingColumns=True)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark estimates table size from file size. Millions of ids compress to a few megabytes on disk, but
    take hundreds of megabytes in a broadcast hash table.
    """
    return df.hint("merge")


def with_shuffle_hint_if_large(df: DataFrame) -> DataFrame:
    """Count ``df`` and apply ``with_shuffle_hint`` if it has too many rows to broadcast."""
    return with_shuffle_hint(df) if df.count() > BROADCAST_ROWS else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` with a broadcast semi join on key hashes, to avoid shuffling a large table.

    Hash collisions may let extra rows through. Returns ``df`` unchanged if ``keys_df`` is too large to broadcast.
    """
    if keys_df.count() > BROADCAST_ROWS:
        return df
    key_hash = F.xxhash64(*keys_df.columns)
    return df.join(
        F.broadcast(keys_df.select(key_hash.alias("_wanted"))),
        key_hash == F.col("_wanted"),
        "left_semi",
    )
