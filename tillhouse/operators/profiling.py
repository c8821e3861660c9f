"""Data profiling: shape, null counts, inferred types and key quality. Each profile scans the data once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
)

from tillhouse.functions.names import column_named
from tillhouse.functions.parsing import parse_csv_field

# Candidate types for schema inference, in order of precedence. Dates remain strings.
INFERRED_TYPES = (LongType(), DoubleType(), BooleanType())

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_shape(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ``position``, name and type, with the table's row and column counts."""
    return _aggregate_per_column(
        df,
        lambda field: {
            "data_type": F.lit(field.dataType.simpleString()),
            "row_count": F.count("*"),
            "column_count": F.lit(len(df.columns)),
        },
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count null or NaN values in each of ``columns`` (all columns by default)."""
    selected = df if columns is None else df.select(*map(column_named, columns))
    return _aggregate_per_column(
        selected, lambda field: {"null_count": F.count_if(_nan_to_null(field).isNull())}
    ).drop("position")


def describe_text(df: DataFrame) -> DataFrame:
    """Profile a table of strings, returning its shape and each column's ``missing_count`` and inferred type.

    The inferred type is the first of ``INFERRED_TYPES`` that parses every non-null value, falling back to
    string. Nulls never widen a type, and an all-null column is inferred as double.
    """

    def build_metrics(field: StructField) -> dict[str, Column]:
        column = column_named(field.name)
        non_null_count = F.count(column)
        row_count = F.count("*")
        inferred = F.when(non_null_count == 0, "double")
        for data_type in INFERRED_TYPES:
            inferred = inferred.when(
                F.count(parse_csv_field(column, data_type)) == non_null_count,
                data_type.simpleString(),
            )
        return {
            "data_type": inferred.otherwise("string"),
            "row_count": row_count,
            "column_count": F.lit(len(df.columns)),
            "missing_count": row_count - non_null_count,
        }

    return _aggregate_per_column(df, build_metrics)


def infer_types(df: DataFrame) -> dict[str, DataType]:
    """Map each column name to the type inferred by ``describe_text``."""
    types_by_name = {
        data_type.simpleString(): data_type
        for data_type in (*INFERRED_TYPES, StringType())
    }
    return {
        row.column_name: types_by_name[row.data_type]
        for row in describe_text(df).collect()
    }


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact ``present_count`` and HyperLogLog ``distinct_estimate`` without shuffling values."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = _nan_to_null(field)
        # Hash first so that the sketch accepts any type and does not skip empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return {
            "present_count": F.count(value),
            "distinct_estimate": F.least(F.hll_sketch_estimate(sketch), F.count(value)),
        }

    return _aggregate_per_column(df, build_metrics).drop("position")


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return a single row with the row, distinct and null counts for a candidate key column."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(key).alias("distinct_count"),
        F.count_if(F.isnull(key)).alias("null_count"),
    )


def _nan_to_null(field: StructField) -> Column:
    value = column_named(field.name)
    return (
        F.nanvl(value, F.lit(None))
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[StructField], dict[str, Column]]
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot the result to one row per column."""
    if not df.columns:
        return _aggregate_per_column(
            df.select(F.lit("").alias("stand_in")), build_metrics
        ).limit(0)
    profiles = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            *(metric.alias(name) for name, metric in build_metrics(field).items()),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
