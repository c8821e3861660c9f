"""Clustered table layouts that enable partition pruning and data skipping for common filters."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schema import CUSTOMERS, ORDERS, Table
from tillhouse.sources.folders import replacing_output
from tillhouse.workspace import checkpoint

_FOLDER_NAME_LENGTH = 60
# A page is the smallest unit of data skipping, so use smaller pages than the Parquet default.
_SMALL_PAGES = {"parquet.page.row.count.limit": "1000"}


class Layout(NamedTuple):
    """A table layout partitioned by ``outer``, with files range-clustered by ``inner``."""

    table: Table
    outer: str
    inner: str

    @property
    def folder_column(self) -> str:
        return f"{self.outer}_folder"


ORDERS_BY_STATUS = Layout(ORDERS, "status", "order_date")
CUSTOMERS_BY_STATE = Layout(CUSTOMERS, "state", "city")
LAYOUTS = (ORDERS_BY_STATUS, CUSTOMERS_BY_STATE)


def write_clustered(rows: DataFrame, path: str, layout: Layout) -> None:
    """Write rows in the given layout, overwriting previous output.

    Range partitioning includes the primary key to spread a skewed status or city across tasks. The outer column
    stays in the data files because directory names cannot represent every string losslessly. The partition column
    is derived after the shuffle because everything upstream runs twice: to sample range bounds, then to shuffle.
    """
    sort_cols = [layout.outer, layout.inner, layout.table.key.name]
    partitioned_df = rows.repartitionByRange(*sort_cols).withColumn(
        layout.folder_column, _folder_name(F.col(layout.outer))
    )
    clustered_df = partitioned_df.sortWithinPartitions(layout.folder_column, *sort_cols)
    replacing_output(clustered_df, path).options(**_SMALL_PAGES).partitionBy(
        layout.folder_column
    ).parquet(path)


def read_clustered(
    spark: SparkSession, path: str, layout: Layout, outer_value: str | None = None
) -> DataFrame:
    """Read a clustered table's declared columns, optionally filtered to one ``outer_value``.

    Filters on the outer or inner column skip row groups and pages using Parquet statistics. Passing
    ``outer_value`` also prunes the other partitions.
    """
    df = spark.read.schema(
        layout.table.schema.add(layout.folder_column, "string")
    ).parquet(path)
    if outer_value is not None:
        filter_value = F.lit(outer_value)
        df = df.filter(
            (F.col(layout.folder_column) == _folder_name(filter_value))
            & (F.col(layout.outer) == filter_value)
        )
    return df.select(*layout.table.columns)


def measure_scan(filtered_df: DataFrame) -> tuple[DataFrame, int]:
    """Run a filtered scan and return its result and the number of rows scanned, from Spark's metrics."""
    result_df = checkpoint(filtered_df)
    scan_node = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return result_df, scan_node.longMetric("numOutputRows").value()


def summarize_clusters(rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the row count and primary key range for each pair of outer and inner values."""
    key_col = layout.table.key.name
    return rows.groupBy(
        F.lit(layout.table.name).alias("table_name"),
        F.col(layout.outer).alias("outer_value"),
        F.col(layout.inner).cast("string").alias("inner_value"),
    ).agg(
        F.count("*").alias("row_count"),
        F.min(key_col).alias("min_id"),
        F.max(key_col).alias("max_id"),
    )


def _folder_name(value: Column) -> Column:
    """Build an ASCII slug that is valid on any filesystem. Colliding values simply share a partition."""
    slug = F.when(value != "", F.regexp_replace(value, r"\P{Alnum}+", "-")).otherwise(
        "-"
    )
    return F.lower(F.left(slug, F.lit(_FOLDER_NAME_LENGTH)))
