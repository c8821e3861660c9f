"""Incrementally merge new batches into a cleaned listings dataset without a full recompute.

The catalogue is stored as a journal. ``listings`` holds the cleaned first record for each product, with its
source and whether its rating was imputed. ``ratings`` holds value counts for all ingested ratings, which is
enough to compute the exact median, and ``files`` tracks the merged files. Each batch writes only the rows
that it changes. Extra columns in a file are preserved as strings under their header names.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from tillhouse.operators import cleaning
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.medians import exact_median, value_counts
from tillhouse.schema import LISTING_COLUMNS, LISTING_TYPES, struct_of
from tillhouse.sources.csv_files import SOURCE, SOURCE_TYPE
from tillhouse.sources.csv_layouts import (
    describe_files,
    scan_layouts,
    with_file_details,
)
from tillhouse.sources.folders import require_source_outside_output
from tillhouse.sources.journal import Journal, with_upsert_keys
from tillhouse.sources.tables import read_listings
from tillhouse.workspace import checkpoint, run_concurrently, materialize

_LISTINGS_SCHEMA = struct_of(
    **LISTING_TYPES, price=DoubleType(), rating_filled=BooleanType()
).add(SOURCE, SOURCE_TYPE)
_TABLE_SCHEMAS = {
    "listings": with_upsert_keys(_LISTINGS_SCHEMA, "product_id"),
    "ratings": with_upsert_keys(
        struct_of(value=DoubleType(), copies=LongType()), "value"
    ),
    "files": struct_of(file_name=StringType(), checksum=StringType()),
}
_RESERVED_COLUMNS = {*_LISTINGS_SCHEMA.names, "file_id", "origin", "step"}
_FROM_TABLE, _FROM_FILES = "table", "files"


def open_catalogue(spark: SparkSession, path: str) -> Journal:
    """Open the catalogue at ``path``, including any extra columns from previously merged files."""
    catalogue = Journal(spark, path, _TABLE_SCHEMAS)
    if commit_dirs := catalogue.folders("listings"):
        _add_columns(catalogue, spark.read.parquet(commit_dirs[0]).columns)
    return catalogue


def start_catalogue(spark: SparkSession, source: str, output: str) -> Journal:
    """Clean and load the ``listings`` table into the catalogue at ``output`` once. Its rows sort before file rows."""
    require_source_outside_output(spark, source, output)
    catalogue = open_catalogue(spark, output)
    if _FROM_TABLE not in catalogue.labels:
        origin = F.expr("struct(NULL, NULL, NULL, row_ord)").cast(SOURCE_TYPE)
        catalogue.commit(
            _FROM_TABLE,
            _prepare_merge(
                catalogue, read_listings(spark, source).withColumn(SOURCE, origin)
            ),
        )
    return catalogue


def merge_new_listings(
    spark: SparkSession, source: str, output: str, multi_line: bool = True
) -> Journal:
    """Merge a directory of listing files into the catalogue at ``output``.

    The result is equivalent to cleaning the table followed by all merged files, ordered by file number.
    Files are identified by name and checksum, so merging one again is a no-op, even from another
    directory. Columns are resolved from each file's own header, which must include all listing columns.
    """
    require_source_outside_output(spark, source, output)
    catalogue = open_catalogue(spark, output)
    if changes := draft_delivery(
        catalogue, with_file_details(spark.read.text(source)), multi_line
    ):
        catalogue.commit(_FROM_FILES, changes)
    return catalogue


def get_current_listings(catalogue: Journal) -> DataFrame:
    """Return one cleaned row per product, with its ``price``, ``file_id`` and ``origin`` (table or files)."""
    origin = F.expr(f"IF({SOURCE}.file_path IS NULL, '{_FROM_TABLE}', '{_FROM_FILES}')")
    listings = catalogue.read_latest("listings").withColumns(
        {"file_id": F.col(SOURCE)["file_id"], "origin": origin}
    )
    return listings.drop("rating_filled", SOURCE)


def draft_delivery(
    catalogue: Journal, lines: DataFrame, multi_line: bool = True
) -> dict[str, DataFrame]:
    """Return the changes to commit for the source files of ``lines``, or an empty dict if all are already merged."""
    new_files = checkpoint(
        describe_files(lines).join(
            catalogue.read("files"), ["file_name", "checksum"], "left_anti"
        )
    )
    records = scan_layouts(new_files, LISTING_TYPES, multi_line)
    if records is None:
        return {}
    extra_columns = [
        name for name in records.columns if name not in (*LISTING_COLUMNS, SOURCE)
    ]
    if conflicts := [
        name for name in extra_columns if name.lower() in _RESERVED_COLUMNS
    ]:
        raise ValueError(
            f"A file has the column {conflicts[0]!r}, a name that the catalogue uses itself."
        )
    _add_columns(catalogue, extra_columns)
    return _prepare_merge(catalogue, materialize(records)) | {"files": new_files}


def _add_columns(catalogue: Journal, columns: list[str]) -> None:
    schema = catalogue.schemas["listings"]
    new_fields = struct_of(
        **{name: StringType() for name in columns if name not in schema.names}
    )
    catalogue.schemas["listings"] = StructType([*schema, *new_fields])


def _prepare_merge(catalogue: Journal, records: DataFrame) -> dict[str, DataFrame]:
    """Compute the upserts needed to merge ``records`` into the catalogue.

    Returns the updated rating counts and the products that are new or now have an earlier record.
    If the median has changed, products with an imputed rating are also re-imputed and included.
    """
    prior = catalogue.read_latest("ratings")
    counts = checkpoint(
        prior.union(value_counts(records, "rating"))
        .groupBy("value")
        .agg(F.expr("sum(copies) copies"))
    )
    old_median, median = run_concurrently(
        catalogue.spark, [partial(exact_median, df) for df in (prior, counts)]
    )

    existing = catalogue.read_latest("listings", records.select("product_id"))
    existing = existing.selectExpr(
        "product_id AS _known_id", f"{SOURCE} AS _known_source"
    )
    deduped = dedup_keep_first(records.drop("row_ord"), order=SOURCE)
    upserts = deduped.join(
        existing,
        F.expr(f"product_id <=> _known_id AND _known_source <= {SOURCE}"),
        "left_anti",
    )
    if median != old_median:
        stale = (
            catalogue.read_latest("listings")
            .filter("rating_filled")
            .drop("rating", "rating_filled", "price")
        )
        upserts = dedup_keep_first(
            upserts.unionByName(stale, allowMissingColumns=True), order=SOURCE
        )
    imputed = cleaning.fill_number(
        upserts.withColumn("rating_filled", F.isnull("rating")), "rating", median
    )
    return {
        "listings": cleaning.derive_price(cleaning.fill_constants(imputed)),
        "ratings": counts,
    }
