"""Helpers for storing intermediate results that survive executor loss, and for running Spark actions concurrently."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import folders

CONCURRENT_ACTIONS = 8
# Target rows per task for ``repartition_by_size``, assuming a few narrow columns.
ROWS_PER_TASK = 500_000

_checkpoint_dir_lock = threading.Lock()
_verified_shared_dirs: set[str] = set()
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        is_local = re.fullmatch(r"local(\[.*\])?", sc.master)
        if not checkpoint_dir:
            if not is_local:
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = folders.make_temp_dir(
                spark, f"file:{tempfile.gettempdir()}", f"tillhouse-{uuid.uuid4().hex}"
            )
        if not is_local and checkpoint_dir not in _verified_shared_dirs:
            _validate_shared_dir(spark, checkpoint_dir)
            _verified_shared_dirs.add(checkpoint_dir)
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the checkpoint directory, kept until the application or its ``scratch_scope`` ends."""
    scratch_dir = folders.make_temp_dir(
        spark, get_checkpoint_dir(spark), f"tillhouse-{purpose}-{uuid.uuid4().hex}"
    )
    _scoped_paths.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this block on exit. DataFrames that read them must not outlive it."""
    scratch_dirs = []
    token = _scoped_paths.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for scratch_dir in scratch_dirs:
            folders.remove_temp_dir(spark, scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that all downstream steps see the same data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that Spark has accurate size statistics and can prune columns.

    Iterative algorithms must call this once per iteration. A checkpoint retains its plan's size estimate,
    which each join multiplies, and after a few iterations the estimate has so many digits that planning stalls.
    """
    table_path = f"{scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(table_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the row count ``size`` to limit task size.

    Adaptive query execution coalesces small partitions, but does not split uniformly large ones.
    """
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), size // ROWS_PER_TASK + 1), *keys
    )


def _validate_shared_dir(spark: SparkSession, folder: str) -> None:
    """Reject a local filesystem path unless executors can see a probe directory created there by the driver."""
    if re.match(r"(?!file:)\w+:", folder) or not folders.qualify_path(
        spark, folder
    ).startswith("file:"):
        return
    probe_dir = folders.make_temp_dir(
        spark, folder, f"tillhouse-probe-{uuid.uuid4().hex}"
    ).removeprefix("file:")

    def check_probe_exists(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"seen": [Path(probe_dir).exists()]})

    num_tasks = spark.sparkContext.defaultParallelism
    if not all(
        is_visible
        for (is_visible,) in spark.range(0, num_tasks, 1, num_tasks)
        .mapInArrow(check_probe_exists, "seen boolean")
        .collect()
    ):
        raise RuntimeError(
            f"spark.checkpoint.dir names {folder}, which the executors do not share."
        )
