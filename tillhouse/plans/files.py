"""CSV queries. The ``listing_files`` and ``sheet_files`` archives are unpacked into a directory before reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import catalogue, listings, sheets
from tillhouse.operators.cleaning import DERIVED_TYPES, clean_listings
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.listings import diff_collections
from tillhouse.operators.profiling import describe_text
from tillhouse.schema import LISTING_TYPES
from tillhouse.sources import csv_files
from tillhouse.sources.archives import LISTING_FILES, SHEET_FILES, unpack_archive
from tillhouse.sources.tables import read_listings
from tillhouse.workspace import scratch_folder


def clean_listings_csv(spark: SparkSession, location: str) -> DataFrame:
    """Clean the raw listing files, write the result as CSV, and read it back."""
    output_dir = scratch_folder(spark, "cleaned")
    listings.clean_listings_csv(
        spark, unpack_archive(spark, location, LISTING_FILES), output_dir
    )
    return listings.read_cleaned_csv(spark, output_dir)


def explore_listings_csv(spark: SparkSession, location: str) -> DataFrame:
    """Profile the raw listing files: row and column counts, inferred types and missing values per column."""
    input_dir = unpack_archive(spark, location, LISTING_FILES)
    return listings.explore_csv(spark, input_dir, scratch_folder(spark, "explored"))


def read_listings_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read the listing files with the listing schema, numbering records in file order."""
    return csv_files.read_csv(
        spark, unpack_archive(spark, location, LISTING_FILES), LISTING_TYPES
    )


def write_listings_csv(spark: SparkSession, location: str) -> DataFrame:
    """Write the ``listings`` table as CSV, preserving row order, and read it back."""
    output_dir = scratch_folder(spark, "saved")
    csv_files.write_csv(read_listings(spark, location), output_dir)
    return csv_files.read_saved_csv(spark, output_dir, LISTING_TYPES)


def merge_new_listings(spark: SparkSession, location: str) -> DataFrame:
    """Build a catalogue from the cleaned ``listings`` table, merge in the listing files, and return the result."""
    output_dir = scratch_folder(spark, "catalogue")
    catalogue.start_catalogue(spark, location, output_dir)
    merged = catalogue.merge_new_listings(
        spark, unpack_archive(spark, location, LISTING_FILES), output_dir
    )
    return catalogue.get_current_listings(merged).drop("file_id")


def diff_listing_collections(spark: SparkSession, location: str) -> DataFrame:
    """Identify products added, removed or changed in the listing files relative to the ``listings`` table.

    Both snapshots are deduplicated to the first row per product before comparison.
    """
    old_snapshot = csv_files.replace_null_markers(read_listings(spark, location))
    new_snapshot = csv_files.scan_csv(
        spark, unpack_archive(spark, location, LISTING_FILES), LISTING_TYPES
    )
    return diff_collections(
        dedup_keep_first(old_snapshot.filter("product_id IS NOT NULL")),
        dedup_keep_first(
            new_snapshot.filter("product_id IS NOT NULL"), order=csv_files.SOURCE
        ),
    )


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read the sales sheet with an inferred schema, numbering records in file order."""
    return csv_files.read_csv(spark, unpack_archive(spark, location, SHEET_FILES))


def write_csv(spark: SparkSession, location: str) -> DataFrame:
    """Clean the ``listings`` table, write it as CSV in the original row order, and read it back."""
    output_dir = scratch_folder(spark, "saved")
    csv_files.write_csv(clean_listings(read_listings(spark, location)), output_dir)
    return csv_files.read_saved_csv(spark, output_dir, LISTING_TYPES | DERIVED_TYPES)


def import_sales_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Load the sales sheet into a table with its original column names, and return it with normalized names."""
    input_dir = unpack_archive(spark, location, SHEET_FILES)
    return sheets.normalize_column_names(
        sheets.import_sales_sheet(spark, input_dir, scratch_folder(spark, "sheet"))
    )


def normalize_sales_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Normalize the sales sheet into order and line item tables, and return the orders."""
    input_dir = unpack_archive(spark, location, SHEET_FILES)
    return sheets.normalize_sales_sheet(
        spark, input_dir, scratch_folder(spark, "sheet")
    )


def import_sheet(spark: SparkSession, location: str) -> DataFrame:
    """The column ``Customer Name`` of every record of the sales sheet."""
    return sheets.read_sheet(
        spark, unpack_archive(spark, location, SHEET_FILES), ["Customer Name"]
    )


def describe_sales_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Return the original name, inferred type and missing value count of each sales sheet column."""
    records = csv_files.scan_csv(
        spark, unpack_archive(spark, location, SHEET_FILES), {}
    )
    return describe_text(records.drop(csv_files.SOURCE)).drop("column_count")
