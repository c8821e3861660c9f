"""Distributed checks for the declared constraints, which Parquet does not enforce.

Each check takes rows from ``conform_schema`` and returns one row per violation, with the ``VIOLATION``
schema; valid data produces no rows. Only keys are shuffled, never whole rows.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillhouse.functions.text import fold
from tillhouse.operators.conform import conform_schema
from tillhouse.operators.frames import empty_df, union_all
from tillhouse.operators.joins import lookup
from tillhouse.schema import Field, ShopTables, Table, struct_of

BAD_TYPE, NULL_VALUE, TOO_LONG, FAILED_CHECK = ROW_RULES = (
    "bad_type",
    "null_value",
    "too_long",
    "failed_check",
)
TAKEN_KEY = "taken_key"
ORPHAN = "orphan"

VIOLATION = struct_of(
    table_name=StringType(),
    batch_id=LongType(),
    row_id=LongType(),
    rule=StringType(),
    column_name=StringType(),
    value_text=StringType(),
)


class RowRule(NamedTuple):
    """A row-level constraint on a single value. ``broken_if`` is a SQL predicate; a null result passes."""

    name: str
    column: str
    broken_if: str


def row_rules(table: Table, rule_names: Collection[str] = ROW_RULES) -> list[RowRule]:
    """Return the table's type, NOT NULL, length and CHECK rules, filtered to ``rule_names``."""
    rules = []
    for field in table.fields:
        column = field.name
        if not field.is_text:
            rules.append(
                RowRule(
                    BAD_TYPE, column, f"{column} IS NULL AND sent.{column} IS NOT NULL"
                )
            )
        if field.required:
            rules.append(RowRule(NULL_VALUE, column, f"sent.{column} IS NULL"))
        if field.max_length:
            rules.append(
                RowRule(
                    TOO_LONG, column, f"char_length(sent.{column}) > {field.max_length}"
                )
            )
        if field.check:
            rules.append(RowRule(FAILED_CHECK, column, f"NOT ({field.check})"))
        if field.choices:
            rules.append(
                RowRule(
                    FAILED_CHECK,
                    column,
                    f"{column} NOT IN ({', '.join(map(repr, field.choices))})",
                )
            )
    return [rule for rule in rules if rule.name in rule_names]


def violates_row_rule(table: Table, rule_names: Collection[str] = ROW_RULES) -> Column:
    """Return whether a row violates any row-level rule in ``rule_names``. The result is never null."""
    return F.expr(
        " OR ".join(
            f"({rule.broken_if}) IS TRUE" for rule in row_rules(table, rule_names)
        )
        or "false"
    )


def check_rows(
    rows: DataFrame, table: Table, rule_names: Collection[str] = ROW_RULES
) -> DataFrame:
    """Report violations of the row-level rules in ``rule_names``, using one scan and no shuffle."""
    rules = row_rules(table, rule_names)
    if not rules:
        return empty_df(rows.sparkSession, VIOLATION)
    args = ", ".join(
        f"'{name}', '{column}', string(sent.{column}), {predicate}"
        for name, column, predicate in rules
    )
    evaluated = rows.selectExpr(
        f"'{table.name}' AS table_name",
        "batch_id",
        "row_id",
        f"stack({len(rules)}, {args}) AS (rule, column_name, value_text, broken)",
    )
    return evaluated.filter("broken").drop("broken")


def check_not_null(rows: DataFrame, table: Table) -> DataFrame:
    """Report null inputs in required columns. Null keys are handled by ``check_primary_key``."""
    return check_rows(rows, table, [NULL_VALUE]).filter(
        F.col("column_name") != table.key.name
    )


def check_length(rows: DataFrame, table: Table) -> DataFrame:
    """Report strings over their column's length limit in code points, adding ``text_length`` and ``max_length``."""
    limits = F.create_map(
        *(
            F.lit(entry)
            for field in table.fields
            for entry in (field.name, field.max_length or 0)
        )
    )
    return check_rows(rows, table, [TOO_LONG]).withColumns(
        {
            "text_length": F.length("value_text"),
            "max_length": limits[F.col("column_name")],
        }
    )


def check_predicates(rows: DataFrame, table: Table) -> DataFrame:
    """Report successfully parsed values that violate their column's CHECK constraint."""
    return check_rows(rows, table, [FAILED_CHECK])


def check_primary_key(rows: DataFrame, table: Table, stored: DataFrame) -> DataFrame:
    """Report rows whose primary key is null, already stored or duplicated, adding ``key_value`` and ``reason``."""
    key_expr = f"{table.key.name} AS key_value"
    null_keys = rows.filter(F.isnull(table.key.name))
    duplicate_keys = find_unique_conflicts(rows, table.key, stored)
    reason_expr = "IF(stored_matches > 0, 'stored_key', 'repeated_key') AS reason"
    return union_all(
        [
            _as_violations(
                null_keys,
                table,
                table.key,
                NULL_VALUE,
                key_expr,
                "'null_key' AS reason",
            ),
            _as_violations(
                duplicate_keys, table, table.key, TAKEN_KEY, key_expr, reason_expr
            ),
        ]
    )


def check_unique(
    rows: DataFrame, table: Table, field: Field, stored: DataFrame
) -> DataFrame:
    """Report rows whose value in a unique column is already stored or duplicated, including the first occurrence."""
    conflicts = find_unique_conflicts(rows, field, stored)
    return _as_violations(conflicts, table, field, unique_rule_name(table, field))


def check_duplicates(rows: DataFrame, table: Table, field: Field) -> DataFrame:
    """Report rows whose value in a unique column duplicates that of a row with a lower ``row_id``."""
    keyed = rows.withColumn("identity", identity(field))
    row_id_bounds = keyed.groupBy("identity").agg(
        F.min("row_id").alias("first"), F.max("row_id").alias("last")
    )
    duplicates = lookup(keyed, row_id_bounds.filter("first < last"), "identity").filter(
        "row_id > first"
    )
    return _as_violations(duplicates, table, field, unique_rule_name(table, field))


def find_unique_conflicts(
    rows: DataFrame, field: Field, stored: DataFrame
) -> DataFrame:
    """Return the input rows that ``check_unique`` reports, adding ``stored_matches`` and ``incoming_matches``.

    Matches with other rows are counted per value rather than joined pairwise, so heavily duplicated
    values do not cause a join explosion.
    """
    incoming = rows.filter(F.col(field.name).isNotNull()).withColumn(
        "identity", identity(field)
    )
    match_counts = (
        incoming.select("identity", F.lit(False).alias("is_stored"))
        .union(stored.select(identity(field), F.lit(True)))
        .groupBy("identity")
        .agg(
            F.expr("count_if(is_stored) AS stored_matches"),
            F.expr("count_if(NOT is_stored) - 1 AS incoming_matches"),
        )
        .filter("incoming_matches >= 0 AND stored_matches + incoming_matches > 0")
    )
    return lookup(incoming, match_counts, "identity").drop("identity")


def check_foreign_key(
    rows: DataFrame, table: Table, field: Field, parents: DataFrame
) -> DataFrame:
    """Report rows whose non-null foreign key ``field`` has no matching key in ``parents``."""
    return _as_violations(orphans(rows, field, parents), table, field, ORPHAN)


def orphans(rows: DataFrame, field: Field, parents: DataFrame) -> DataFrame:
    """Return the input rows that ``check_foreign_key`` reports."""
    parent_keys = parents.select(F.col(field.parent.key.name).alias(field.name))
    return rows.filter(F.col(field.name).isNotNull()).join(
        parent_keys, field.name, "left_anti"
    )


def audit_stored(stored: ShopTables) -> DataFrame:
    """Report all violations in tables that were written without validation, using the primary key as ``row_id``."""
    checks = []
    for table, rows in stored.items():
        insert_rows = rows.selectExpr(
            "bigint(NULL) AS batch_id", f"{table.key.name} AS row_id", "*"
        )
        checks.append(
            check_all_rules(
                conform_schema(insert_rows, table), table, rows.limit(0), stored
            )
        )
    return union_all(checks)


def check_all_rules(
    rows: DataFrame, table: Table, stored: DataFrame, parents: ShopTables
) -> DataFrame:
    """Report violations of all the table's constraints, ignoring batch boundaries."""
    return union_all(
        [
            check_rows(rows, table),
            *(
                check_unique(rows, table, field, stored)
                for field in table.unique_fields
            ),
            *(
                check_foreign_key(rows, table, field, parents[field.parent])
                for field in table.foreign_keys
            ),
        ]
    )


def known_keys(table: Table, stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the union of a table's stored and incoming primary keys."""
    return stored.select(table.key.name).union(
        incoming.select(table.key.name).distinct()
    )


def identity(field: Field) -> Column:
    """Return the comparison key for uniqueness checks. Text is case- and accent-folded."""
    return fold(F.col(field.name)) if field.is_text else F.col(field.name)


def unique_rule_name(table: Table, field: Field) -> str:
    """Return a column's uniqueness rule name: ``taken_key`` for the primary key, otherwise e.g. ``taken_email``."""
    return TAKEN_KEY if field is table.key else f"taken_{field.name}"


def _as_violations(
    rows: DataFrame, table: Table, field: Field, rule: str, *extra_exprs: str
) -> DataFrame:
    return rows.selectExpr(
        f"'{table.name}' AS table_name",
        "batch_id",
        "row_id",
        f"'{rule}' AS rule",
        f"'{field.name}' AS column_name",
        f"string({field.name}) AS value_text",
        *extra_exprs,
    )
