"""Parse rows from SQL scripts of multi-row ``INSERT INTO name [(columns)] VALUES (...), (...);`` statements.

Strings are single-quoted, with embedded quotes and backslashes doubled or backslash-escaped. Numbers,
TRUE, FALSE, NULL and DEFAULT are unquoted, and ``--`` starts a comment. Each file is parsed as a whole
with Spark's regex functions; the SQL is never executed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_insert_value
from tillhouse.schema import TABLES, Field, Table

# Repeated groups are possessive to avoid backtracking and deep recursion on long statements.
# Character runs within rows use greedy quantifiers, which Java matches faster.
_STRING_LITERAL = r"'(?:[^'\\]+|\\.|'')*+'"
_COMMENT = r"--[^\n]*+"
_STATEMENT = rf"(?s)(?:[^';-]+|{_STRING_LITERAL}|{_COMMENT}|[^;])++"
_BLANK = rf"\A(?:\s++|{_COMMENT})*+\z"
_VALUE = rf"(?:{_STRING_LITERAL}|[\w.+-]+)"
_INSERT_HEADER_PATTERN = (
    r"(?is)\A\s*+INSERT\s++INTO\s++`?(\w++)`?\s*+(?:\(([\w\s,`]++)\))?\s*+VALUES"
)
_AFTER_VALUE = r"(?<=[^)])\s*"
_AFTER_ROW = r"(?<=\))\s*"
_BEFORE_VALUE = rf"(?:{_AFTER_VALUE},|(?:\A|{_AFTER_ROW},)\s*\()\s*"
# Captures a value, or an empty token at the end of a row or of the input. Each match is anchored to the previous
# one, so tokenizing stops at the first syntax error and only well-formed input ends in two empty tokens.
_TOKEN_PATTERN = rf"(?s)\G(?:{_BEFORE_VALUE}({_VALUE})|{_AFTER_VALUE}\)|{_AFTER_ROW}\z)"


def read_statements(spark: SparkSession, scripts_dir: str) -> DataFrame:
    """Return ``file_name``, ``statement_no``, ``statement`` (comments stripped) and any ``problem`` per statement.

    One additional column per table holds the statement's typed rows. It is null unless the statement targets
    that table and parses without errors. Columns omitted from the INSERT take their default, or null.
    """
    scripts_df = spark.read.text(scripts_dir, wholetext=True)
    statements = F.regexp_extract_all(
        F.ltrim("value", F.lit("\N{BYTE ORDER MARK}")), F.lit(_STATEMENT), 0
    )
    column_list = F.nullif(
        F.regexp_extract("statement", _INSERT_HEADER_PATTERN, 2), F.lit("")
    )
    parsed_statement = F.struct(
        F.lower(F.regexp_extract("statement", _INSERT_HEADER_PATTERN, 1)).alias(
            "target"
        ),
        F.regexp_extract_all(F.lower(column_list), F.lit(r"\w+"), 0).alias("listed"),
        F.regexp_extract_all(
            F.regexp_replace("statement", _INSERT_HEADER_PATTERN, ""),
            F.lit(_TOKEN_PATTERN),
            1,
        ).alias("tokens"),
    )
    column_offsets = F.coalesce(
        *(
            F.when(F.col("target") == table.name, _column_offsets(table))
            for table in TABLES
        )
    )
    inserts_df = (
        scripts_df.select(
            "_metadata.file_name",
            F.posexplode(statements).alias("statement_no", "statement"),
        )
        .filter(~F.col("statement").rlike(_BLANK))
        .withColumn("statement", _strip_comments(F.col("statement")))
        .select("*", F.inline(F.array(parsed_statement)))
        .withColumns({"row_ends": _row_end_positions(), "positions": column_offsets})
        .withColumns(
            {
                table.name: F.when(F.col("target") == table.name, _parse_rows(table))
                for table in TABLES
            }
        )
    )
    error = F.when(F.col("target") == "", "not an INSERT statement").when(
        F.isnull("row_ends"), "malformed rows"
    )
    for table in TABLES:
        error = error.when(F.col("target") == table.name, _validation_error(table))
    validated_df = inserts_df.withColumn("problem", error.otherwise("unknown table"))
    table_cols = (
        F.when(F.isnull("problem"), F.col(table.name)).alias(table.name)
        for table in TABLES
    )
    return validated_df.select(
        "file_name", "statement_no", "statement", "problem", *table_cols
    )


def _strip_comments(statement: Column) -> Column:
    """Strip SQL comments, leading ones first, so string literals are only scanned if ``--`` still appears."""
    body = F.regexp_replace(statement, rf"\G(\s*+){_COMMENT}", "$1")
    return F.when(
        body.contains("--"),
        F.regexp_replace(body, rf"(?s)({_STRING_LITERAL})|{_COMMENT}", "$1"),
    ).otherwise(body)


def _row_end_positions() -> Column:
    """Return the index of each end-of-row token, or null if the rows are malformed."""
    row_ends = F.filter(
        F.sequence(F.lit(0), F.size("tokens") - 2), lambda i: F.get("tokens", i) == ""
    )
    return F.when(F.slice("tokens", -2, 2) == F.lit(["", ""]), row_ends)


def _insert_columns(table: Table) -> Column:
    return F.coalesce("listed", F.lit(table.columns))


def _column_offsets(table: Table) -> Column:
    """Return each column's offset back from the end of a row. Omitted columns get 0, the empty end-of-row token."""
    reversed_cols = F.reverse(_insert_columns(table))
    return F.transform(
        F.lit(table.columns),
        lambda name: F.array_position(reversed_cols, name).cast("int"),
    )


def _validation_error(table: Table) -> Column:
    columns = _insert_columns(table)
    expected_row_ends = F.transform(
        "row_ends", lambda _, i: (i + 1) * (F.size(columns) + 1) - 1
    )
    return (
        F.when(
            F.array_intersect(columns, F.lit(table.columns)) != columns,
            "unknown or repeated column",
        )
        .when(F.col("row_ends") != expected_row_ends, "wrong number of values")
        .when(F.exists(table.name, lambda row: row.isNull()), "unreadable value")
    )


def _parse_rows(table: Table) -> Column:
    """Parse a statement's rows into the table's types. A row with an unparseable value becomes null.

    Spark re-evaluates an expression on every use inside a ``transform``, so each step is a separate ``transform``.
    """

    def extract_tokens(row_end: Column) -> Column:
        token_indexes = {
            name: row_end - F.col("positions")[i]
            for i, name in enumerate(table.columns)
        }
        return F.struct(
            *(
                F.get("tokens", index).alias(name)
                for name, index in token_indexes.items()
            )
        )

    def unquote_values(row: Column) -> Column:
        return F.struct(
            *(
                _unquote_value(row[field.name], field).alias(field.name)
                for field in table.fields
            )
        )

    def cast_values(raw_row: Column) -> Column:
        values = (
            parse_insert_value(raw_row[field.name], field.type).alias(field.name)
            for field in table.fields
        )
        return F.struct(raw_row.alias("texts"), F.struct(*values).alias("values"))

    def null_if_unparseable(row: Column) -> Column:
        nulls_match = (
            row["texts"][name].isNull() == row["values"][name].isNull()
            for name in table.columns
        )
        return F.when(F.least(*nulls_match), row["values"])

    return reduce(
        F.transform,
        (extract_tokens, unquote_values, cast_values, null_if_unparseable),
        F.col("row_ends"),
    )


def _unquote_value(value: Column, field: Field) -> Column:
    unquoted = value.substr(F.lit(2), F.length(value) - 2)
    unescaped = F.regexp_replace(unquoted, r"""'(')|\\(['"\\])""", "$1$2")
    return (
        F.when(
            value.startswith("'"),
            F.when(value.contains("''") | value.contains("\\"), unescaped).otherwise(
                unquoted
            ),
        )
        .when(F.upper(value).isin("", "DEFAULT"), F.lit(field.default))
        .when(F.upper(value) != "NULL", value)
    )
