"""Read CSV files with schema drift (reordered or extra columns), using each file's own header."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.sources.csv_files import scan_csv
from tillhouse.sources.folders import list_files_in_bulk

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def with_file_details(lines_df: DataFrame) -> DataFrame:
    """Add source file metadata to a batch or streaming DataFrame of text lines."""
    return lines_df.select(
        "value",
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
    )


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``file_name``, ``first_line`` and ``checksum`` per file in ``with_file_details`` output."""
    line_position = F.struct("file_block_start", F.monotonically_increasing_id())
    indexed_df = lines_df.filter("value != ''").withColumn("place", line_position)
    return indexed_df.groupBy("file_path", "file_name").agg(
        F.min_by("value", "place").alias("first_line"),
        F.sum(F.xxhash64("value").cast("decimal(28,0)"))
        .cast("string")
        .alias("checksum"),
    )


def scan_layouts(
    files_df: DataFrame, types: Mapping[str, DataType], multi_line: bool = True
) -> DataFrame | None:
    """Read the files listed by ``describe_files`` and union them by column name. Return None if there are no files.

    Only paths and header lines are collected to the driver; any scan needs the paths there. Missing columns
    are filled with null, but a file missing a column in ``types`` raises an error.
    """
    list_files_in_bulk(files_df.sparkSession)
    paths_by_header = defaultdict(list)
    for first_line, file_uri in sorted(
        files_df.select("first_line", "file_path").collect(), key=lambda row: row[1]
    ):
        paths_by_header[first_line].append(
            _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file_uri))
        )
    dfs = [
        scan_csv(files_df.sparkSession, paths, types, multi_line, _parse_header(line))
        for line, paths in paths_by_header.items()
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        if dfs
        else None
    )


def _parse_header(first_line: str) -> list[str] | None:
    """Parse column names from the first line. Return None for empty or duplicate names, or a multiline header."""
    names = next(csv.reader([first_line]))
    return (
        names
        if first_line.count('"') % 2 == 0 and len({*names} - {""}) == len(names)
        else None
    )
