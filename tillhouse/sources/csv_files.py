"""Read and write directories of CSV files, preserving record order and text content.

Every file starts with a header. Quoted fields may contain commas, line breaks and doubled quotes.
Backslashes are literal, and whitespace is not trimmed.

Files are ordered by the numeric prefix of their name (``7.csv``, ``12_march.csv``), which
is their ``file_id``, and then by path.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from tillhouse.functions.names import column_named
from tillhouse.functions.parsing import parse_csv_field
from tillhouse.operators.joins import BROADCAST_ROWS
from tillhouse.operators.ordering import with_preceding_totals
from tillhouse.operators.profiling import infer_types
from tillhouse.schema import struct_of
from tillhouse.sources.folders import replacing_output
from tillhouse.workspace import checkpoint, materialize, get_shuffle_partitions

# Field values read as null, whether quoted or not.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Source metadata column. Sorting by it restores the original record order.
SOURCE = "_source"
SOURCE_TYPE = struct_of(
    file_id=LongType(), file_path=StringType(), block=LongType(), sequence=LongType()
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SAVED_CSV_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n", "emptyValue": ""}
# Spark pads part file numbers to five digits, so names would not sort correctly beyond this limit.
_MAX_PART_FILES = 100_000


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read typed records, prepending ``row_ord`` (a contiguous zero-based index) and ``file_id``.

    If ``types`` is omitted, they are inferred in a full pass over the data.
    """
    records_df = number_records(
        scan_csv(spark, path, types or {}, multi_line), "row_ord"
    )
    data_cols = [
        column_named(name) for name in records_df.drop(SOURCE, "row_ord").columns
    ]
    if types is None:
        records_df = _cast_columns(
            records_df, infer_types(records_df.select(data_cols))
        )
    return records_df.select("row_ord", f"{SOURCE}.file_id", *data_cols)


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    types: Mapping[str, DataType],
    multi_line: bool = True,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read records and their ``SOURCE`` metadata without a shuffle. Missing and unparseable fields become null.

    Columns come from the header and are cast to ``types``, defaulting to string; an empty directory yields
    the columns in ``types``. The header must include every column in ``types``, and a file with a mismatched
    header fails the scan. Multiline files are not splittable, so disable ``multi_line`` for very large
    files with no embedded line breaks, or see ``large_csv``.
    """
    header = resolve_header(
        spark, path if isinstance(path, str) else path[0], types, header
    )
    # Spark generates names for unnamed columns, and those names would fail its header validation.
    has_unnamed_cols = any(re.fullmatch(r"_c\d+", name) for name in header)
    reader = spark.read.schema(_string_schema(header)).options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=has_unnamed_cols
    )
    raw_df = reader.csv(path).select(
        *(_marker_to_null(column_named(name)).alias(name) for name in header), _source()
    )
    return _cast_columns(raw_df, types)


def parse_records(
    raw_df: DataFrame, header: Sequence[str], types: Mapping[str, DataType]
) -> DataFrame:
    """Parse rows of raw ``record`` text and ``SOURCE`` metadata into the same output as ``scan_csv``."""
    options = {
        name: str(value) for name, value in _CSV_OPTIONS.items() if name != "header"
    }
    parsed_df = raw_df.select(
        F.from_csv("record", _string_schema(header).toDDL(), options).alias("fields"),
        SOURCE,
    )
    return _cast_columns(
        parsed_df.select(
            *(_marker_to_null(F.col("fields")[name]).alias(name) for name in header),
            SOURCE,
        ),
        types,
    )


def replace_null_markers(rows: DataFrame) -> DataFrame:
    """Replace ``NULL_MARKERS`` with null in all string columns."""
    return rows.withColumns(
        {
            name: _marker_to_null(column_named(name))
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
    )


def number_records(
    df: DataFrame, index_col: str, within_files: bool = False
) -> DataFrame:
    """Add a zero-based record index, either global or per file. Output row order is not guaranteed.

    Records are materialized so they are parsed only once. Only the per-split row counts are sorted and summed.
    """
    df = materialize(df)
    split_cols = ["file_id", "file_path", "block"]
    sizes_df = (
        df.select(f"{SOURCE}.*")
        .groupBy(split_cols)
        .agg(F.expr("count(*) size"), F.expr("min(sequence) first"))
    )
    sizes_df = checkpoint(sizes_df)
    partition_cols, order_cols = (
        (["file_path"], ["block"]) if within_files else ([], split_cols)
    )
    offsets_df = with_preceding_totals(
        sizes_df, partition_cols, order_cols, {"before": F.col("size")}
    )
    offsets_df = offsets_df.selectExpr(
        "file_path AS _path", "block AS _block", "before - first AS _shift"
    )
    join_condition = F.expr(f"{SOURCE}.file_path = _path AND {SOURCE}.block = _block")
    joined_df = df.join(
        F.broadcast(offsets_df) if sizes_df.count() <= BROADCAST_ROWS else offsets_df,
        join_condition,
    )
    return joined_df.withColumn(index_col, F.expr(f"{SOURCE}.sequence + _shift")).drop(
        *offsets_df.columns
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header's column names, or an empty list if there are no files."""
    try:
        return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []


def resolve_header(
    spark: SparkSession,
    path: str,
    required_cols: Collection[str],
    header: Sequence[str] | None = None,
) -> Sequence[str]:
    """Return ``header``, falling back to the files' header, then ``required_cols``. Raise on missing required columns."""
    header = header or read_header(spark, path) or list(required_cols)
    if missing_cols := [name for name in required_cols if name not in header]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_cols)}.")
    return header


def write_csv(rows: DataFrame, folder: str, order: str = "row_ord") -> None:
    """Write rows to CSV files whose names sort in row order, overwriting previous output.

    The ``order`` column is dropped. Nulls and empty strings are both written as empty fields.
    """
    if get_shuffle_partitions(rows.sparkSession) <= _MAX_PART_FILES:
        sorted_df = rows.orderBy(order)
    else:
        sorted_df = rows.repartitionByRange(
            _MAX_PART_FILES, order
        ).sortWithinPartitions(order)
    replacing_output(sorted_df.drop(order), folder).options(
        **_SAVED_CSV_OPTIONS, maxRecordsPerFile=0
    ).csv(folder)


def read_saved_csv(
    spark: SparkSession, folder: str, types: Mapping[str, DataType]
) -> DataFrame:
    """Read ``write_csv`` output, prepending a zero-based ``row_index``. Only empty fields are treated as null."""
    schema = struct_of(
        **{name: types.get(name, StringType()) for name in read_header(spark, folder)}
    )
    df = (
        spark.read.schema(schema)
        .options(**_SAVED_CSV_OPTIONS, multiLine=True)
        .csv(folder)
    )
    indexed_df = number_records(df.select("*", _source()), "row_index")
    return indexed_df.select("row_index", *map(column_named, schema.names))


def _string_schema(header: Sequence[str]) -> StructType:
    return struct_of(**dict.fromkeys(header, StringType()))


def _marker_to_null(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)


def _cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    typed_cols = {
        name: parse_csv_field(column_named(name), types[name])
        for name in df.columns
        if name in types
    }
    return df.withColumns(typed_cols)


def _source() -> Column:
    return F.struct(
        F.regexp_substr("_metadata.file_name", F.lit("^-?[0-9]+(?=[._])"))
        .try_cast("bigint")
        .alias("file_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("sequence"),
    ).alias(SOURCE)
