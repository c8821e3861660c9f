"""Backfill a stream by replaying stored data.

The data is split into micro-batches that land sequentially, and the query is restarted for each one.
This bounds the work lost to an interruption and leaves the stream ready to continue with live data.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.ordering import range_bucket
from tillhouse.sources import folders
from tillhouse.sources.archives import unpack_files
from tillhouse.workspace import run_concurrently


class Replay:
    """Stages feeds of stored data under ``base_dir`` and replays them to a stream in micro-batches."""

    def __init__(
        self, spark: SparkSession, base_dir: str, num_batches: int = 3
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self.deliveries = num_batches
        self._staging: dict[str, Callable[[str], None]] = {}

    def in_order(self, feed: str, rows: DataFrame, order_by: str) -> str:
        """Add a feed replayed by ascending ``order_by``, with ties in the same batch. Return its landing directory."""
        return self._add(
            feed,
            lambda path: _write_micro_batches(
                rows, range_bucket(rows, order_by, self.deliveries), path
            ),
        )

    def scattered(self, feed: str, rows: DataFrame, key: str) -> str:
        """Add an unordered feed, spread evenly across batches by the hash of ``key``. Return its landing directory."""
        return self._add(feed, partial(_write_micro_batches, rows, self._by_hash(key)))

    def scattered_files(self, feed: str, archive_df: DataFrame) -> str:
        """Add an unordered feed of an archive's CSV files. Return its landing directory."""
        subfolder = F.format_string("delivery=%d", self._by_hash("file_id"))
        return self._add(feed, partial(unpack_files, archive_df, subfolder=subfolder))

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Stage all feeds, then land one batch at a time, running the query from ``start_query`` to completion for each."""
        staging_actions = [
            partial(stage_feed, f"{self.folder}/waiting/{feed}")
            for feed, stage_feed in self._staging.items()
        ]
        run_concurrently(self.spark, staging_actions)
        for batch_dir in (
            f"delivery={batch_index}" for batch_index in range(self.deliveries)
        ):
            for feed in self._staging:
                staging_dir = f"{self.folder}/waiting/{feed}"
                if batch_dir in folders.list_names(self.spark, staging_dir):
                    folders.move(
                        self.spark,
                        f"{staging_dir}/{batch_dir}",
                        f"{self.folder}/landing/{feed}/{batch_dir}",
                    )
            start_query().awaitTermination()

    def _add(self, feed: str, stage_feed: Callable[[str], None]) -> str:
        self._staging[feed] = stage_feed
        landing_dir = f"{self.folder}/landing/{feed}"
        folders.make_dirs(self.spark, landing_dir)
        return landing_dir

    def _by_hash(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.deliveries))


def _write_micro_batches(rows: DataFrame, delivery: Column, path: str) -> None:
    rows.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(path)
