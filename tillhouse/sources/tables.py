"""Read and write the shop's Parquet tables, each a file or directory at ``<location>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StructType

from tillhouse.schema import LISTING_TYPES, TABLES, ShopTables, Table, struct_of
from tillhouse.sources.folders import replacing_output
from tillhouse.workspace import run_concurrently


def scan_table(
    spark: SparkSession, location: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. Passing a schema avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{location}/{name}.parquet")


def write_table(rows: DataFrame, location: str, name: str) -> DataFrame:
    """Write a table, overwriting any existing one, and return a DataFrame that reads it back."""
    path = f"{location}/{name}.parquet"
    replacing_output(rows, path).parquet(path)
    return scan_table(rows.sparkSession, location, name, rows.schema)


def write_tables(
    tables: Mapping[str, DataFrame], location: str
) -> dict[str, DataFrame]:
    """Write multiple tables concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, location, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))


def read_stored(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a stored table with its declared schema."""
    return scan_table(spark, location, table.stored_name, table.schema)


def read_incoming(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table's unvalidated incoming rows."""
    return scan_table(spark, location, table.incoming_name, table.incoming_schema)


def read_legacy_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a legacy table whose constraints were never enforced. The leading ``row_id`` is the position in its export."""
    return scan_table(
        spark,
        location,
        table.legacy_name,
        StructType([*struct_of(row_id=LongType()), *table.schema]),
    )


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read multiple stored tables and return them in the order given."""
    return [read_stored(spark, location, table) for table in tables]


def read_shop(spark: SparkSession, location: str) -> ShopTables:
    """Read all four stored tables."""
    return {table: read_stored(spark, location, table) for table in TABLES}


def read_feeds(spark: SparkSession, location: str) -> ShopTables:
    """Read the incoming rows for all four tables."""
    return {table: read_incoming(spark, location, table) for table in TABLES}


def read_listings(spark: SparkSession, location: str) -> DataFrame:
    """Read the collected listings with their position ``row_ord``. NaN marks a missing value and is read as null."""
    return replace_nan_with_null(
        scan_table(
            spark, location, "listings", struct_of(row_ord=LongType(), **LISTING_TYPES)
        )
    )


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count it as non-null and sort it above every number."""
    float_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return rows.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in float_columns}
    )
