"""An append-only journal of Parquet tables with atomic multi-table commits.

Each step writes its tables to ``<table>/step=<n>``, then commits by creating an empty marker file in
``_published``. Readers only see committed steps, so they get all of a step's tables or none.
Partial output from an interrupted writer is overwritten when the step is retried. Concurrent writers
are not supported.

Every 8th step is a snapshot that compacts the previous 7, every 64th the previous 63, and so on.
Over a million steps, readers open at most 42 directories per table and a row is rewritten at most 6 times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.operators.dedup import dedup_keep_last
from tillhouse.operators.frames import empty_df
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.sources import folders
from tillhouse.workspace import run_concurrently

SNAPSHOT_EVERY = 8


def with_upsert_keys(schema: StructType, *keys: str) -> StructType:
    """Mark ``keys`` as the schema's upsert key. A key must be unique within a step and supersedes its earlier rows."""
    return StructType(
        [
            StructField(
                field.name, field.dataType, metadata={"key": field.name in keys}
            )
            for field in schema
        ]
    )


class Journal:
    """The tables at a location, as of the steps committed when the journal was opened.

    ``labels`` lists the label of each committed step, which lets a writer detect work that has
    already been committed.
    """

    def __init__(
        self, spark: SparkSession, location: str, schemas: Mapping[str, StructType]
    ) -> None:
        self.spark = spark
        self.location = location
        self.schemas = dict(schemas)
        self.labels = [
            marker.partition("-")[2]
            for marker in folders.list_names(spark, f"{location}/_published")
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table's committed rows. Tables with upsert keys may include superseded rows."""
        return self._scan(table, self.folders(table)).drop("step")

    def read_latest(self, table: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the latest row per upsert key. ``keys_df`` is a best-effort filter, so other keys may still appear."""
        step_paths = self.folders(table)
        df = self._scan(table, step_paths)
        if step_paths and keys_df is not None:
            df = prefilter_by_keys(df, keys_df)
        return (self._latest(table, df) if len(step_paths) > 1 else df).drop("step")

    def commit(self, label: str, changes: Mapping[str, DataFrame]) -> None:
        """Write the next step and create its commit marker."""
        self.stage(changes)
        folders.create_marker(
            self.spark, f"{self.location}/_published/{len(self.labels):09d}-{label}"
        )
        self.labels.append(label)

    def stage(self, changes: Mapping[str, DataFrame]) -> None:
        """Write tables for the next step without committing it."""
        tables = (
            self.schemas if _compacted_step_count(len(self.labels)) > 1 else changes
        )
        run_concurrently(
            self.spark,
            [partial(self._write, table, changes.get(table)) for table in tables],
        )

    def folders(self, table: str, first_step: int = 0) -> list[str]:
        """List the directories holding a table's committed rows from ``first_step`` onward, newest first."""
        step, paths = len(self.labels) - 1, []
        while step >= first_step:
            paths.append(f"{self.location}/{table}/step={step}")
            step -= _compacted_step_count(step)
        return [path for path in paths if folders.exists(self.spark, path)]

    def _write(self, table: str, df: DataFrame | None) -> None:
        step = len(self.labels)
        schema = self.schemas[table]
        df = empty_df(self.spark, schema) if df is None else df.to(schema)
        if paths_to_compact := self.folders(
            table, step + 1 - _compacted_step_count(step)
        ):
            df = self._latest(
                table,
                self._scan(table, paths_to_compact).union(
                    df.withColumn("step", F.lit(step))
                ),
            )
        step_path = f"{self.location}/{table}/step={step}"
        folders.replacing_output(df.drop("step"), step_path).parquet(step_path)

    def _latest(self, table: str, df: DataFrame) -> DataFrame:
        keys = [
            field.name for field in self.schemas[table] if field.metadata.get("key")
        ]
        return dedup_keep_last(df, keys, "step") if keys else df

    def _scan(self, table: str, step_paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schemas[table], StructField("step", IntegerType())])
        if not step_paths:
            return empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.location}/{table}")
            .parquet(*step_paths)
        )


def _compacted_step_count(step: int) -> int:
    """Return the number of steps compacted into ``step``, including itself."""
    count = 1
    while (step + 1) % (count * SNAPSHOT_EVERY) == 0:
        count *= SNAPSHOT_EVERY
    return count
