"""Helpers for constructing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        single_row_df(spark)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
