"""Data quality checks against the declared constraints. Stored tables are never modified."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import loading
from tillhouse.operators import conform, constraints, profiling
from tillhouse.operators.frames import union_all
from tillhouse.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    Field,
    Table,
)
from tillhouse.sources.tables import read_feeds, read_incoming, read_shop, read_stored
from tillhouse.workspace import scratch_folder

_RULES = (
    *constraints.ROW_RULES,
    constraints.TAKEN_KEY,
    "taken_email",
    constraints.ORPHAN,
)


def quarantine_incoming_rows(spark: SparkSession, location: str) -> DataFrame:
    """Split incoming rows into valid and quarantined sets, and flag the rules each quarantined row violates."""
    quarantined_by_table = loading.quarantine_incoming_rows(
        spark, location, scratch_folder(spark, "quarantine")
    )
    flags = [f"array_contains(reasons.rule, '{rule}') AS {rule}" for rule in _RULES]
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "row_id", *flags)
        for table, df in quarantined_by_table.items()
    )


def conform_schema(spark: SparkSession, location: str) -> DataFrame:
    """Cast incoming orders to their declared types and flag unparseable dates and amounts."""
    flag_by_column = {"order_date": "bad_date", "total_amount": "bad_amount"}
    cast_failed = {
        rule.column: rule.broken_if
        for rule in constraints.row_rules(ORDERS, [constraints.BAD_TYPE])
    }
    flags = [
        f"{cast_failed[column]} AS {flag}" for column, flag in flag_by_column.items()
    ]
    return _read_conformed(spark, location, ORDERS).selectExpr(
        "row_id", *ORDERS.columns, *flags
    )


def apply_defaults(spark: SparkSession, location: str) -> DataFrame:
    """Apply defaults to incoming rows and return the resulting value of each column that declares one."""

    def apply_field_default(table: Table, field: Field) -> DataFrame:
        df = read_incoming(spark, location, table).withColumn(
            "defaulted", conform.is_omitted(field)
        )
        return conform.apply_defaults(df, table).select(
            F.lit(table.name).alias("table_name"),
            "row_id",
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("value_text"),
            "defaulted",
        )

    return union_all(
        apply_field_default(table, field)
        for table in TABLES
        for field in table.fields
        if field.default is not None
    )


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Find nulls in the required columns of incoming rows, excluding primary keys."""
    return _run_check(spark, location, constraints.check_not_null, *TABLES).select(
        "table_name", "row_id", "column_name"
    )


def check_length(spark: SparkSession, location: str) -> DataFrame:
    """Find incoming strings that exceed their column's maximum length."""
    violations = _run_check(
        spark, location, constraints.check_length, CUSTOMERS, PRODUCTS, ORDERS
    )
    return violations.select(
        "table_name", "row_id", "column_name", "text_length", "max_length"
    )


def check_predicates(spark: SparkSession, location: str) -> DataFrame:
    """Find incoming values that violate a check constraint, such as a negative price."""
    violations = _run_check(
        spark, location, constraints.check_predicates, PRODUCTS, ORDERS, ORDER_ITEMS
    )
    return violations.select("table_name", "row_id", "column_name", "value_text")


def check_primary_key(spark: SparkSession, location: str) -> DataFrame:
    """Find incoming rows whose primary key is null, already stored or duplicated within the feed."""
    shop = read_shop(spark, location)
    feeds = read_feeds(spark, location)
    violations = union_all(
        constraints.check_primary_key(feeds[table], table, shop[table])
        for table in TABLES
    )
    return violations.select("table_name", "row_id", "key_value", "reason")


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Find incoming customers whose email matches a stored or another incoming row, ignoring case and accents."""
    incoming = read_incoming(spark, location, CUSTOMERS)
    stored = read_stored(spark, location, CUSTOMERS)
    conflicts = constraints.find_unique_conflicts(incoming, CUSTOMERS["email"], stored)
    return conflicts.select(
        "row_id", "customer_id", "email", "stored_matches", "incoming_matches"
    )


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find incoming orders and items whose foreign key matches no stored or incoming parent row."""
    parent_keys = {
        table: constraints.known_keys(
            table,
            read_stored(spark, location, table),
            read_incoming(spark, location, table),
        )
        for table in (CUSTOMERS, PRODUCTS, ORDERS)
    }
    return union_all(
        constraints.check_foreign_key(
            read_incoming(spark, location, table),
            table,
            field,
            parent_keys[field.parent],
        )
        for table in TABLES
        for field in table.foreign_keys
    ).selectExpr(
        "table_name", "row_id", "column_name", "bigint(value_text) AS missing_id"
    )


def audit_stored_tables(spark: SparkSession, location: str) -> DataFrame:
    """Count violations per stored table and rule type. Tables exported separately can contain orphan rows."""
    shop = read_shop(spark, location)
    row_counts = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
        for table, df in shop.items()
    )
    violation_counts = [
        F.count_if(F.col("rule") == rule).alias(rule)
        for rule in _RULES
        if rule != constraints.BAD_TYPE
    ]
    return (
        row_counts.unionByName(constraints.audit_stored(shop), allowMissingColumns=True)
        .groupBy("table_name")
        .agg(F.max("row_count").alias("row_count"), *violation_counts)
    )


def key_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return row, distinct and null counts for the primary key of each stored and incoming table."""
    return union_all(
        profiling.key_profile(read(spark, location, table), name, table.key.name)
        for table in TABLES
        for name, read in (
            (table.stored_name, read_stored),
            (table.incoming_name, read_incoming),
        )
    )


def _read_conformed(spark: SparkSession, location: str, table: Table) -> DataFrame:
    return conform.conform_schema(read_incoming(spark, location, table), table)


def _run_check(
    spark: SparkSession,
    location: str,
    check: Callable[[DataFrame, Table], DataFrame],
    *tables: Table,
) -> DataFrame:
    return union_all(
        check(_read_conformed(spark, location, table), table) for table in tables
    )
