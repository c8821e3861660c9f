"""Shared streaming helpers for reading a landing directory and committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.folders import list_files_in_bulk
from tillhouse.sources.journal import Journal
from tillhouse.workspace import scratch_scope

BatchTransform = Callable[[Journal, DataFrame], Mapping[str, DataFrame]]


def read_parquet_stream(
    spark: SparkSession, landing: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a landing directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def start_journal_stream(
    stream_df: DataFrame,
    journal: Journal,
    transform: BatchTransform,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes ``transform(journal, batch_df)`` as one journal commit per micro-batch.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes the
    available files and stops. On restart, Spark can replay the last micro-batch with the same batch ID,
    so the commit label is used to detect whether it was already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"delivery-{batch_id}"
        if label in journal.labels:
            # Consume the batch anyway: a stateful query only saves its state when its rows are read.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(journal.spark):
                journal.commit(label, transform(journal, batch_df))

    list_files_in_bulk(stream_df.sparkSession)
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{journal.location}/_stream"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_batch).start()
