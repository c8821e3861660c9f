"""Archive tables, which store one CSV file per row as ``file_id``, ``file_name`` and ``csv_text``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillhouse.schema import struct_of
from tillhouse.sources import folders, task_files
from tillhouse.sources.tables import scan_table
from tillhouse.workspace import scratch_folder

LISTING_FILES = "listing_files"
SHEET_FILES = "sheet_files"

_ARCHIVE = struct_of(file_id=LongType(), file_name=StringType(), csv_text=StringType())


def read_archive(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an archive table."""
    return scan_table(spark, location, name, _ARCHIVE)


def unpack_archive(spark: SparkSession, location: str, name: str) -> str:
    """Extract an archive's CSV files to a new scratch directory and return its path."""
    scratch_dir = scratch_folder(spark, name)
    unpack_files(read_archive(spark, location, name), scratch_dir)
    return scratch_dir


def unpack_files(
    archive: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write each ``csv_text`` value byte for byte to ``<file_id>.csv`` from the executors.

    Files are named by ID because IDs are unique and define the file order; ``file_name`` guarantees
    neither. Spark's writers cannot set output file names, so this uses Arrow's filesystem API.
    """
    path = F.format_string("%d.csv", "file_id")
    files_df = archive.select(
        (path if subfolder is None else F.concat_ws("/", subfolder, path)).alias(
            "path"
        ),
        "csv_text",
    )
    write_partition = partial(
        _write_files, folders.qualify_path(archive.sparkSession, folder)
    )
    files_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _write_files(
    folder: str, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunks:
        for path, text in zip(batch["path"], batch["csv_text"]):
            with task_files.creating(f"{folder}/{path}") as file:
                file.write(text.as_buffer())
        yield batch.select(["path"])
