"""Jobs that load incoming rows into the stored tables.

Each job writes the updated tables under the same names as in its input, so that its output can be
the input of another job. The input is never modified.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import inserts, posting
from tillhouse.operators.conform import conform_schema
from tillhouse.operators.frames import union_all
from tillhouse.reporting import report
from tillhouse.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    ShopTables,
    Table,
)
from tillhouse.sources.folders import require_source_outside_output
from tillhouse.sources.insert_scripts import read_statements
from tillhouse.sources.tables import (
    read_feeds,
    read_incoming,
    read_legacy_table,
    read_shop,
    read_stored,
    write_table,
    write_tables,
)
from tillhouse.workspace import checkpoint, run_concurrently, materialize

# Load parent tables before child tables. Tables within a stage do not depend on each other.
LOAD_STAGES = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS,))


def load_shop_database(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load all incoming batches into the four tables, accepting or rejecting each batch atomically.

    Also writes ``rejections`` (the constraint violations of rejected batches) and ``batches`` (the outcome
    of every batch), and returns ``batches``. Stock is not decremented.
    """
    require_source_outside_output(spark, source, output)
    shop, feeds = read_shop(spark, source), read_feeds(spark, source)

    def load_table(table: Table) -> inserts.InsertResult:
        result = inserts.append_validated(table, feeds[table], shop)
        return result._replace(
            rows=write_table(result.rows.drop("batch_id"), output, table.stored_name)
        )

    results = {}
    for stage in LOAD_STAGES:
        results |= zip(
            stage,
            run_concurrently(spark, [partial(load_table, table) for table in stage]),
        )
        shop |= {table: results[table].rows for table in stage}
    batches = union_all(
        results[table].batches.selectExpr(f"'{table.name}' AS table_name", "*")
        for table in TABLES
    )
    rejections = union_all(results[table].rejections for table in TABLES)
    return write_tables({"batches": batches, "rejections": rejections}, output)[
        "batches"
    ]


def load_insert_scripts(spark: SparkSession, source: str, output: str) -> ShopTables:
    """Load a directory of SQL INSERT scripts into the four typed tables and return the tables.

    Only data types are validated. A statement that fails to parse loads no rows and is written to
    ``unread_statements``, with the error in ``problem``.
    """
    require_source_outside_output(spark, source, output)
    unparsed_text = F.when(F.col("problem").isNotNull(), F.col("statement"))
    statements = materialize(
        read_statements(spark, source).withColumn("statement", unparsed_text)
    )
    parse_errors = statements.filter("problem IS NOT NULL").select(
        "file_name", "statement_no", "problem", "statement"
    )
    parsed_tables = {
        table.stored_name: statements.select(F.inline(table.name)) for table in TABLES
    }
    written = write_tables(parsed_tables | {"unread_statements": parse_errors}, output)
    report(f"{written['unread_statements'].count()} statements could not be read.")
    return {table: written[table.stored_name] for table in TABLES}


def migrate_legacy_tables(spark: SparkSession, source: str, output: str) -> ShopTables:
    """Migrate the legacy tables to stored tables, enforcing all constraints, and return each table's ``quarantine``.

    Parent tables are migrated first, so rows that reference a quarantined row are quarantined as orphans.
    """
    require_source_outside_output(spark, source, output)
    migrated, quarantined = {}, {}

    def migrate_table(table: Table) -> None:
        valid_df, invalid_df = inserts.enforce_rules(
            table, read_legacy_table(spark, source, table), migrated
        )
        migrated[table] = write_table(valid_df, output, table.stored_name)
        quarantined[table] = write_table(invalid_df, f"{output}/quarantine", table.name)

    for stage in LOAD_STAGES:
        run_concurrently(spark, [partial(migrate_table, table) for table in stage])
    return quarantined


def append_validated(
    spark: SparkSession, source: str, output: str, table: Table = CUSTOMERS
) -> DataFrame:
    """Append a table's valid incoming batches and return the updated table with each new row's ``batch_id``.

    Also writes the new rows' keys and batch IDs to ``changes``, and constraint violations to ``rejections``.
    """
    require_source_outside_output(spark, source, output)
    stored = {
        required: read_stored(spark, source, required)
        for required in (table, *table.parents)
    }
    result = inserts.append_validated(
        table, read_incoming(spark, source, table), stored
    )
    return _write_with_changes(
        result.rows, table, "batch_id IS NOT NULL", output, rejections=result.rejections
    )


def upsert_products(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert incoming products and return the updated table with each product's ``outcome``.

    Also records inserts and updates in ``changes``. Rows that violate a constraint are written to ``quarantine``.
    """
    require_source_outside_output(spark, source, output)
    merged = inserts.upsert_rows(
        PRODUCTS,
        read_incoming(spark, source, PRODUCTS),
        read_stored(spark, source, PRODUCTS),
    )
    written = _write_with_changes(
        merged.rows, PRODUCTS, "outcome != 'kept'", output, quarantine=merged.quarantine
    )
    return written.fillna({"outcome": "kept"})


def decrement_stock(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Subtract all incoming quantities from stock and return the products with their requested quantities.

    Also writes the requested quantities to ``changes``.
    """
    require_source_outside_output(spark, source, output)
    items = conform_schema(read_incoming(spark, source, ORDER_ITEMS), ORDER_ITEMS)
    products = checkpoint(
        posting.decrement_stock(read_stored(spark, source, PRODUCTS), items)
    )
    return _write_with_changes(products, PRODUCTS, "true", output)


def quarantine_incoming_rows(
    spark: SparkSession, source: str, output: str
) -> ShopTables:
    """Route each incoming row to ``passed`` or ``quarantine`` and return each table's quarantined rows."""
    require_source_outside_output(spark, source, output)
    shop = read_shop(spark, source)
    feeds = read_feeds(spark, source)

    def validate_table(table: Table) -> DataFrame:
        valid_df, invalid_df = inserts.audit_rows(table, feeds, shop)
        write_table(valid_df, f"{output}/passed", table.name)
        return write_table(invalid_df, f"{output}/quarantine", table.name)

    return dict(
        zip(
            TABLES,
            run_concurrently(
                spark, [partial(validate_table, table) for table in TABLES]
            ),
        )
    )


def _write_with_changes(
    df: DataFrame, table: Table, change_filter: str, output: str, **extras: DataFrame
) -> DataFrame:
    """Write a table's declared columns, plus a ``changes`` table with the key and extra columns of changed rows."""
    changes = df.filter(change_filter).drop(*table.columns[1:])
    written = write_tables(
        {table.stored_name: df.select(*table.columns), "changes": changes, **extras},
        output,
    )
    return written[table.stored_name].join(written["changes"], table.key.name, "left")
