"""Read a single large multiline CSV file in parallel.

A task that starts in the middle of the file cannot know whether it is inside a quoted field. The first
pass therefore probes each split under both initial quote states, returning the first record offset and
the final quote state for each. The driver chains these results, a few values per split, to resolve the
record boundaries, and a second pass reads the records between them. No records are shuffled.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.sources import csv_files, folders, task_files
from tillhouse.sources.csv_files import SOURCE, SOURCE_TYPE

MAX_SPLIT_BYTES = 32 * 2**20

# A quote opens a quoted field only at the start of the field. An unterminated field runs to the end of the input.
_QUOTED_FIELD_PATTERN = rb'(?<![^,\n])"[^"]*(?:""[^"]*)*(?:"|(\Z))'
_RECORD_PATTERN = re.compile(rb'((?:[^"\n]+|%b|")*)(?:\n|\Z)' % _QUOTED_FIELD_PATTERN)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def scan_large_csv(
    spark: SparkSession,
    file: str,
    column_types: Mapping[str, DataType],
    split_bytes: int | None = None,
) -> DataFrame:
    """Read one uncompressed CSV file. The result matches ``csv_files.scan_csv`` regardless of split size."""
    file, file_size = folders.qualify_path(spark, file), folders.file_size(spark, file)
    split_bytes = split_bytes or min(
        MAX_SPLIT_BYTES, 1 + file_size // spark.sparkContext.defaultParallelism
    )
    num_tasks = max(spark.sparkContext.defaultParallelism, file_size // MAX_SPLIT_BYTES)
    probe_schema = (
        "split bigint, starts_quoted boolean, first_record bigint, ends_quoted boolean"
    )
    probes_df = spark.range(0, file_size, split_bytes, num_tasks).mapInArrow(
        partial(_probe_splits, file, split_bytes), probe_schema
    )

    probe_results = {
        (split, starts_quoted): result
        for split, starts_quoted, *result in probes_df.collect()
    }
    start_offsets = []
    in_quotes = False
    for split in range(0, file_size, split_bytes):
        first_record_offset, in_quotes = probe_results[split, in_quotes]
        start_offsets += [] if first_record_offset is None else [first_record_offset]

    read_records = partial(_read_records, file, [*start_offsets, file_size])
    records_df = spark.range(0, len(start_offsets), 1, num_tasks).mapInArrow(
        read_records, "block bigint, sequence bigint, record binary"
    )
    source_col = F.struct(F.lit(None), F.lit(file), "block", "sequence").cast(
        SOURCE_TYPE
    )
    decoded_df = records_df.select(
        F.make_valid_utf8(F.col("record").cast("string")).alias("record"),
        source_col.alias(SOURCE),
    )
    return csv_files.parse_records(
        decoded_df, csv_files.resolve_header(spark, file, column_types), column_types
    )


def _probe_splits(
    file: str, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
        offset, lines = _read_lines_in_range(file, split, split + split_bytes)
        probe_results = []
        for starts_quoted in (False, True):
            data = b'"' * starts_quoted + lines
            matches = _RECORD_PATTERN.finditer(data)
            relative_offset = (
                _RECORD_PATTERN.match(data).end() - 1 if starts_quoted else 0
            )
            probe_results.append(
                {
                    "split": split,
                    "starts_quoted": starts_quoted,
                    "first_record": (
                        offset + relative_offset
                        if relative_offset < len(lines)
                        else None
                    ),
                    "ends_quoted": any(match[2] is not None for match in matches),
                }
            )
        arrow_types = [pa.int64(), pa.bool_(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_pylist(
            probe_results, pa.schema(zip(probe_results[0], arrow_types))
        )


def _read_lines_in_range(file: str, start: int, stop: int) -> tuple[int, bytes]:
    """Return the starting offset and contents of the lines that begin in the byte range ``[start, stop)``."""
    with io.BufferedReader(task_files.open_file(file)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        elif stream.read(len(_BYTE_ORDER_MARK)) != _BYTE_ORDER_MARK:
            stream.seek(0)
        offset = stream.tell()
        if start and offset >= stop:
            return offset, b""
        return offset, stream.read(max(stop - 1 - offset, 0)) + stream.readline()


def _read_records(
    file: str, bounds: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index in chain.from_iterable(
        batch["id"].to_pylist() for batch in batches
    ):
        with task_files.open_file(file) as stream:
            data = stream.read_at(
                bounds[block_index + 1] - bounds[block_index], bounds[block_index]
            )
        raw_records = (
            match[1].removesuffix(b"\r") for match in _RECORD_PATTERN.finditer(data)
        )
        # Skip the header, which is the first record of the first block.
        records = pa.array(
            list(filter(None, raw_records))[block_index == 0 :], pa.binary()
        )
        sequence = pa.array(range(len(records)), pa.int64())
        block_offsets = pa.repeat(bounds[block_index], len(records))
        yield pa.record_batch(
            {"block": block_offsets, "sequence": sequence, "record": records}
        )
