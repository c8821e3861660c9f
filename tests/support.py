"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import contextlib
import csv
import io
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from tillhouse.schema import LISTING_TYPES, TABLES, struct_of

ARCHIVE_SCHEMA = struct_of(
    file_id=LongType(), file_name=StringType(), csv_text=StringType()
)
SCHEMAS = {
    **{table.stored_name: table.schema for table in TABLES},
    **{table.incoming_name: table.incoming_schema for table in TABLES},
    **{
        table.legacy_name: StructType([*struct_of(row_id=LongType()), *table.schema])
        for table in TABLES
    },
    "listings": struct_of(row_ord=LongType(), **LISTING_TYPES),
    "listing_files": ARCHIVE_SCHEMA,
    "sheet_files": ARCHIVE_SCHEMA,
}
SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_shop_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all shop tables as Parquet. Tables that are not provided are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_table_rows(location: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def csv_text(
    header: Sequence[str], records: Iterable[Sequence], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *records])
    return buffer.getvalue()


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_file_contents(directory: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(map(tuple, expected))
    missing = list((expected_counts - actual_counts).elements())
    extra = []
    for row in (actual_counts - expected_counts).elements():
        if approx_match := next(
            (candidate for candidate in missing if _rows_approx_equal(row, candidate)),
            None,
        ):
            missing.remove(approx_match)
        else:
            extra.append(row)
        if len(extra) == 5:
            break
    assert (
        not extra and not missing
    ), f"unexpected: {extra}; {len(missing)} missing, such as: {missing[:5]}"


def assert_matches_sql(actual: DataFrame, sql: str, location: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{location}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual, expected.fetchall())


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-11)
        )
        for a, b in zip(left, right)
    )
