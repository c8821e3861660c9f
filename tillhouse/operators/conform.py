"""Conform raw insert rows to a table's declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tillhouse.functions.parsing import parse_insert_value
from tillhouse.functions.text import normalize_spelling
from tillhouse.schema import Field, Table

# Sentinel for a value omitted from an insert.
DEFAULT_MARKER = "DEFAULT"


def is_omitted(field: Field) -> Column:
    """Return whether the insert omitted this value. An explicit null does not count as omitted."""
    return F.col(field.name).eqNullSafe(DEFAULT_MARKER)


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Fill omitted values and missing columns with their declared defaults, still as strings."""
    df = _add_missing_columns(df, table)
    return df.withColumns(
        {
            field.name: _or_default(field, df.schema[field.name].dataType)
            for field in table.fields
        }
    )


def conform_schema(df: DataFrame, table: Table) -> DataFrame:
    """Apply defaults and conform ``df`` to the table's column order and types.

    Unparseable values become null, and enumerated values are normalized to their declared spelling.
    Undeclared columns come first. The ``sent`` struct preserves the raw values, so that parse
    failures can be distinguished from null inputs.
    """
    df = _add_missing_columns(df, table)
    return df.select(
        *(name for name in df.columns if name not in table.columns),
        *(
            _cast_to_declared_type(field, df.schema[field.name].dataType).alias(
                field.name
            )
            for field in table.fields
        ),
        F.struct(*table.columns).alias("sent"),
    )


def _add_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    missing_columns = {
        field.name: F.lit(None if field.default is None else DEFAULT_MARKER).cast(
            "string"
        )
        for field in table.fields
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def _or_default(field: Field, source_type: DataType) -> Column:
    if field.default is None or source_type != StringType():
        return F.col(field.name)
    return F.when(is_omitted(field), field.default).otherwise(F.col(field.name))


def _cast_to_declared_type(field: Field, source_type: DataType) -> Column:
    value = _or_default(field, source_type)
    if source_type != field.type:
        value = parse_insert_value(value.cast("string"), field.type)
    return normalize_spelling(value, field.choices) if field.choices else value
