"""Jobs that profile raw CSV files and clean them into a CSV dataset."""

from __future__ import annotations

import json
import textwrap
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.names import column_named
from tillhouse.operators import cleaning
from tillhouse.operators.frames import single_row_df
from tillhouse.operators.ordering import head_and_tail_rows
from tillhouse.operators.profiling import describe_text
from tillhouse.reporting import report
from tillhouse.schema import LISTING_TYPES
from tillhouse.sources.csv_files import (
    SOURCE,
    number_records,
    read_saved_csv,
    scan_csv,
    write_csv,
)
from tillhouse.sources.folders import replacing_output, require_source_outside_output
from tillhouse.sources.large_csv import scan_large_csv
from tillhouse.sources.tables import write_tables
from tillhouse.workspace import checkpoint, run_concurrently, materialize

_WAS_MISSING = "_was_missing"


@dataclass(frozen=True)
class CleaningReport:
    """Data quality metrics for a cleaning run. Missing values and high ratings are counted before deduplication."""

    missing_before: dict[str, int]
    missing_after: dict[str, int]
    high_rated: int
    duplicates: int
    zero_prices: int
    rows: int
    columns: int


def clean_listings_csv(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = cleaning.QUANTITY_SEED,
    multi_line: bool = True,
) -> CleaningReport:
    """Clean a directory of listing files, writing ``cleaned`` (CSV in the original row order) and a ``report``.

    Both outputs are overwritten, so an interrupted run is safe to retry. With ``multi_line`` disabled,
    fields must not contain line breaks, and large files are split across tasks.
    """
    require_source_outside_output(spark, source, output)
    return _clean_listings(
        materialize(scan_csv(spark, source, LISTING_TYPES, multi_line)),
        SOURCE,
        output,
        seed,
    )[1]


def clean_large_csv(
    spark: SparkSession, file: str, output: str, seed: int = cleaning.QUANTITY_SEED
) -> DataFrame:
    """Clean a single large listings file in parallel, even if it has multiline fields.

    Writes the same outputs as ``clean_listings_csv`` and returns the cleaned rows with a leading ``record_no``
    column giving each record's position in the file.
    """
    require_source_outside_output(spark, file, output)
    records = number_records(
        scan_large_csv(spark, file, LISTING_TYPES), "record_no"
    ).drop(SOURCE)
    return _clean_listings(records, "record_no", output, seed)[0].selectExpr(
        "record_no", "* EXCEPT (record_no)"
    )


def read_cleaned_csv(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows written by ``clean_listings_csv``, each with its ``row_index``."""
    return read_saved_csv(
        spark, f"{output}/cleaned", LISTING_TYPES | cleaning.DERIVED_TYPES
    )


def explore_csv(
    spark: SparkSession, source: str, output: str, multi_line: bool = True
) -> DataFrame:
    """Profile a directory of raw CSV files without assuming a schema.

    Writes and logs ``sample``, the first and last five records. Writes and returns ``columns``: the
    dataset's shape, and each column's inferred type and missing value count.
    """
    require_source_outside_output(spark, source, output)
    records = scan_csv(spark, source, {}, multi_line)
    profile = {
        "columns": describe_text(records.drop(SOURCE)),
        "sample": head_and_tail_rows(records, order=SOURCE),
    }
    written = write_tables(profile, output)
    for record in written["sample"].drop(SOURCE).collect():
        report(textwrap.shorten(str(record), 300))
    return written["columns"]


def _clean_listings(
    raw_df: DataFrame, order_by: str, output: str, seed: int
) -> tuple[DataFrame, CleaningReport]:
    spark = raw_df.sparkSession
    filled = cleaning.fill_missing_values(_with_missing_flags(raw_df, order_by))

    def clean_and_write() -> tuple[DataFrame, Row]:
        df = checkpoint(
            cleaning.price_products(filled.drop(_WAS_MISSING), seed, order_by)
        )
        collect_counts = df.selectExpr("count(*)", "count_if(price = 0)").first
        return (
            df,
            run_concurrently(
                spark,
                [collect_counts, partial(write_csv, df, f"{output}/cleaned", order_by)],
            )[0],
        )

    (cleaned, (row_count, zero_prices)), counts = run_concurrently(
        spark, [clean_and_write, partial(_count_missing_values, filled)]
    )
    metrics = CleaningReport(
        missing_before=counts.before.asDict(),
        missing_after=counts.after.asDict(),
        high_rated=counts.high_rated,
        duplicates=counts.records - row_count,
        zero_prices=zero_prices,
        rows=row_count,
        columns=len(cleaned.columns) - 1,
    )
    report(str(metrics))
    report_df = single_row_df(spark).select(F.lit(json.dumps(asdict(metrics))))
    report_dir = f"{output}/report"
    replacing_output(report_df, report_dir).text(report_dir)
    return cleaned, metrics


def _with_missing_flags(raw_df: DataFrame, order_by: str) -> DataFrame:
    flags = (
        column_named(name).isNull().alias(name)
        for name in raw_df.columns
        if name != order_by
    )
    return raw_df.withColumn(_WAS_MISSING, F.struct(*flags))


def _count_missing_values(filled: DataFrame) -> Row:
    """Count nulls per column before and after imputation, high ratings and total records in one aggregation."""
    columns = filled.schema[_WAS_MISSING].dataType.names
    return filled.agg(
        F.struct(
            *(F.count_if(F.col(_WAS_MISSING)[name]).alias(name) for name in columns)
        ).alias("before"),
        F.struct(
            *(F.count_if(column_named(name).isNull()).alias(name) for name in columns)
        ).alias("after"),
        F.count_if(F.col("rating") >= cleaning.HIGH_RATING).alias("high_rated"),
        F.count("*").alias("records"),
    ).first()
