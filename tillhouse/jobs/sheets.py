"""Import the exported sales sheet, whose column names contain spaces and punctuation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType

from tillhouse.functions.money import ITEM_TOTAL_TYPE, total
from tillhouse.functions.names import column_named, snake_case
from tillhouse.functions.parsing import parse_csv_field
from tillhouse.operators.joins import lookup
from tillhouse.schema import SHEET_TYPES
from tillhouse.sources.csv_files import SOURCE, number_records, scan_csv
from tillhouse.sources.folders import require_source_outside_output
from tillhouse.sources.tables import write_table, write_tables
from tillhouse.workspace import materialize


def import_sales_sheet(
    spark: SparkSession, source: str, output: str, multi_line: bool = True
) -> DataFrame:
    """Load a folder of sheet files into the ``sales_sheet`` table, preserving the header names, and return it."""
    require_source_outside_output(spark, source, output)
    return write_table(
        read_sheet(spark, source, multi_line=multi_line), output, "sales_sheet"
    )


def normalize_sales_sheet(
    spark: SparkSession, source: str, output: str, multi_line: bool = True
) -> DataFrame:
    """Normalize a folder of sheet files into ``sheet_orders`` and ``sheet_lines``, and return ``sheet_orders``.

    Lines are deduplicated by row key, keeping the first record, and grouped into orders by order reference.
    Records missing either field, and duplicates, are written to ``set_aside`` with a rejection ``reason``.
    """
    require_source_outside_output(spark, source, output)
    raw_types = SHEET_TYPES | {"Net Amount": StringType()}
    records = materialize(
        normalize_column_names(scan_csv(spark, source, raw_types, multi_line))
    )
    first_seen = (
        records.filter("order_ref IS NOT NULL")
        .groupBy("row_key")
        .agg(F.min("source").alias("first"))
    )
    reason = F.expr(
        "CASE WHEN row_key IS NULL THEN 'no_row_key' WHEN order_ref IS NULL THEN 'no_order_ref'"
        " WHEN source != first THEN 'repeated_row_key' END"
    )
    validated = materialize(
        lookup(records, first_seen, "row_key", "left")
        .withColumn("reason", reason)
        .drop("first")
    )
    amount = F.col("net_amount")
    decimal_amount = F.when(
        parse_csv_field(amount, DoubleType()).isNotNull(),
        amount.try_cast(ITEM_TOTAL_TYPE),
    )
    parsed_columns = {
        "sold_on": _parse_date(F.col("sold_on")),
        "net_amount": decimal_amount,
    }
    lines = validated.filter("reason IS NULL").withColumns(parsed_columns)
    tables = {
        "sheet_orders": _aggregate_orders(lines),
        "sheet_lines": lines.drop("reason", "source"),
        "set_aside": validated.filter("reason IS NOT NULL").selectExpr(
            "source.file_id", "* EXCEPT (source)"
        ),
    }
    return write_tables(tables, output)["sheet_orders"]


def read_sheet(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read all records without cleaning them, prepending ``file_id`` and a zero-based, per-file ``record_no``.

    ``columns`` selects a subset of the columns by header name.
    """
    records = scan_csv(spark, folder, SHEET_TYPES, multi_line)
    selected_columns = [
        column_named(name) for name in columns or records.drop(SOURCE).columns
    ]
    numbered = number_records(
        records.select(*selected_columns, SOURCE), "record_no", within_files=True
    )
    return numbered.select(f"{SOURCE}.file_id", "record_no", *selected_columns)


def normalize_column_names(sheet: DataFrame) -> DataFrame:
    """Select each column by its exact name and call it by its plain one: ``Customer Name`` as ``customer_name``."""
    return sheet.select(
        *(column_named(name).alias(snake_case(name)) for name in sheet.columns)
    )


def _parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd or dd/mm/yyyy format."""
    return parse_csv_field(
        F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
        DateType(),
    )


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("source")))

    return lines.groupBy("order_ref").agg(
        first_non_null("sold_on").alias("order_date"),
        *(
            first_non_null(name).alias(name)
            for name in ("customer_name", "ship_to_city")
        ),
        F.count("*").alias("line_count"),
        F.count_if(F.isnull("net_amount")).alias("unpriced_lines"),
        total(F.expr("greatest(net_amount, 0)"), ITEM_TOTAL_TYPE).alias("sales_amount"),
        total(F.expr("least(net_amount, 0)"), ITEM_TOTAL_TYPE).alias("refund_amount"),
    )
