"""Streaming ingestion of listing files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.catalogue import draft_delivery, open_catalogue
from tillhouse.sources.csv_layouts import with_file_details
from tillhouse.streaming.deliveries import start_journal_stream


def stream_clean_listings(
    spark: SparkSession,
    landing: str,
    output: str,
    every: str | None = None,
    multi_line: bool = True,
) -> StreamingQuery:
    """Merge listing files into the catalogue at ``output`` as they arrive, in any order.

    The earliest record for each product takes precedence, even if its file arrives late. Each file is
    streamed as text lines, then parsed into the listing types using its own header.
    """
    lines_df = with_file_details(
        spark.readStream.option("recursiveFileLookup", True).text(landing)
    )
    merge_batch = partial(draft_delivery, multi_line=multi_line)
    return start_journal_stream(
        lines_df, open_catalogue(spark, output), merge_batch, every
    )
