"""Strict parsing of strings into numbers, dates and booleans. Malformed input yields null and never fails a job.

A plain cast is too lenient: it accepts ``12d``, ``0x1p3`` and ``inf`` as numbers and ``2025-4`` as
a date. Values must therefore match a regex for the target type before they are cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

_TYPE_PATTERNS = {
    IntegerType: r"[+-]?[0-9]+",
    LongType: r"[+-]?[0-9]+",
    DecimalType: r"[+-]?[0-9]+(\.[0-9]+)?",
    DoubleType: r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BooleanType: r"(?i)true|false",
}
_INSERT_BOOLEAN_PATTERN = r"(?i)true|false|1|0"

# Formatting characters to strip from prices: the rupee sign, digit separators and stray quotes.
_PRICE_FORMATTING_PATTERN = '[₹,"]'
_WHITE_SPACE = r"\p{IsWhite_Space}*+"


def parse_csv_field(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field. Whitespace is not trimmed, so a padded number yields null."""
    if data_type == StringType():
        return text
    return _cast_if_matches(_TYPE_PATTERNS[type(data_type)], text, data_type)


def parse_insert_value(text: Column, data_type: DataType) -> Column:
    """Parse a value from an insert.

    Strings are returned unchanged. Other values may be padded with spaces, booleans may be 1 or 0, and
    decimals are rounded to their scale, half away from zero.
    """
    if data_type == StringType():
        return text
    if data_type == BooleanType():
        return _cast_if_matches(_INSERT_BOOLEAN_PATTERN, F.trim(text), data_type)
    return parse_csv_field(F.trim(text), data_type)


def read_price(text: Column) -> Column:
    """Extract the number from a price string such as ``"₹2,349.00"``, or return null if unparseable."""
    stripped = F.regexp_replace(text, _PRICE_FORMATTING_PATTERN, "")
    number_pattern = rf"\A{_WHITE_SPACE}({_TYPE_PATTERNS[DoubleType]}){_WHITE_SPACE}\z"
    return F.nullif(F.regexp_extract(stripped, number_pattern, 1), F.lit("")).cast(
        "double"
    )


def parse_price(text: Column) -> Column:
    """Parse a price string, defaulting to 0 for null or malformed values."""
    return F.coalesce(read_price(text), F.lit(0.0))


def _cast_if_matches(pattern: str, text: Column, data_type: DataType) -> Column:
    return F.when(
        text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type.simpleString())
    )
