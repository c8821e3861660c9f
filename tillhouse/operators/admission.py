"""Batch admission control, equivalent to applying batches serially in ascending ``batch_id`` order.

Batches interact only through limited resources: a key or an email must be unique, and a product has
finite stock. Rows express their requirements on these resources as *claims*:

``batch_id``
    the claiming batch, which also determines the processing order.
``key``, ``text``, ``resource``
    the composite resource key (``THING``). None of these may be null.
``units``
    the amount the row consumes, summed per batch and resource key. A total of 0 requires the resource
    to be exhausted already, as when an order item requires its order's key to exist.
``free``
    the units initially available, unless overridden by the supplies.
``origin``
    an opaque value that lets the caller trace the claim to its source.

A batch is accepted if all its claims are satisfied when it is applied. Only accepted batches consume units.

Most resources are uncontended, and one aggregation filters out their claims. Another rejects batches
that would fail even in isolation. The rest form independent *conflict groups*, connected by the resources
they compete for. Each group is split into *cells* of consecutive claims, and all cells are replayed in
parallel. A cell has only an upper bound on what earlier cells consume, so claims that this bound cannot
resolve are deferred to the next pass. Only a group that spans several cells, such as one for a
best-selling product, needs a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components_large
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_preceding_totals
from tillhouse.workspace import checkpoint, materialize

CELL_CLAIMS = 200_000

THING = ["key", "text", "resource"]
_CLAIM = ["batch_id", *THING, "units", "origin", "free"]
_JUDGED = [*_CLAIM, "rejected", "holds"]


def failed_claims(claims: DataFrame, supplies: DataFrame) -> DataFrame:
    """Return the claims that fail in serial order: one row per batch and resource key, with the lowest ``origin``.

    ``supplies`` gives the units left ``free`` by stored rows. Every claim of a rejected batch is
    evaluated, so that all rejection reasons can be reported. ``claims`` is scanned twice.
    """
    passes = [_with_batch_status(_precheck_claims(claims, supplies))]
    while not passes[-1].where("holds IS NULL").isEmpty():
        status_df = _with_batch_status(passes[-1]) if passes[1:] else passes[0]
        passes.append(
            materialize(
                _replayed(
                    _assign_conflict_groups(
                        status_df.where("holds IS NULL OR NOT rejected")
                    )
                )
            )
        )
    return union_all(
        pass_df.where("NOT holds").select("batch_id", *THING, "origin")
        for pass_df in passes
    )


def _precheck_claims(claims: DataFrame, supplies: DataFrame) -> DataFrame:
    """Return the claims that could fail. ``holds`` is false if they fail regardless of other batches, else null."""
    stored = supplies.withColumnRenamed("free", "if_stored")
    by_resource = claims.unionByName(stored, allowMissingColumns=True).groupBy(*THING)
    contended = by_resource.agg(
        F.expr("coalesce(min(if_stored), min(free)) AS free"),
        F.expr("sum(units) AS asked"),
        F.expr("min(units) = 0 AS needed"),
        F.expr("min(batch_id) < max(batch_id) AS shared"),
    ).where(
        "asked > greatest(free, 0) OR (needed AND free > 0 AND (asked = 0 OR shared))"
    )
    # Checkpoint because Spark would not split a skewed key in a join that feeds directly into the aggregation below.
    contended_claims = checkpoint(
        lookup(claims.drop("free"), contended, THING).select(*_CLAIM, "asked")
    )
    return (
        contended_claims.groupBy("batch_id", *THING, "free", "asked")
        .agg(F.expr("sum(units) AS units"), F.expr("min(origin) AS origin"))
        .withColumn("rejected", F.expr("IF(units > 0, units > free, asked < free)"))
        .selectExpr(*_CLAIM, "rejected", "IF(rejected, false, NULL) AS holds")
    )


def _with_batch_status(claims: DataFrame) -> DataFrame:
    """Add the batch-level ``rejected`` and ``undecided`` flags to each claim."""
    batch_status = claims.groupBy("batch_id").agg(
        F.expr("bool_or(rejected) AS rejected"),
        F.expr("bool_or(holds IS NULL) AND NOT bool_or(rejected) AS undecided"),
    )
    return checkpoint(lookup(claims.drop("rejected"), batch_status, "batch_id"))


def _assign_conflict_groups(claims: DataFrame) -> DataFrame:
    """Assign a ``conflict`` group and a ``cell`` to each claim that still needs to be replayed.

    ``free`` is reduced by the units that earlier accepted batches consumed, and ``asked`` is an upper bound on
    what earlier undecided batches could consume. ``at_edge`` flags claims whose batch may cross a cell boundary.
    """
    key_hash = F.xxhash64(*THING)
    edges = claims.where("undecided").select(
        key_hash.alias("a"), F.xxhash64("batch_id").alias("b")
    )
    sum_exprs = {
        "taken": F.expr("IF(rejected OR undecided, 0, units)"),
        "asked": F.expr("IF(undecided, units, 0)"),
    }
    pending = with_preceding_totals(claims, THING, ["batch_id"], sum_exprs).where(
        "undecided OR holds IS NULL"
    )
    grouped = checkpoint(
        lookup(
            pending,
            connected_components_large(edges),
            key_hash == F.col("node"),
            "left",
        )
        .withColumn("free", F.expr("free - taken"))
        .select(*_JUDGED, "asked", F.coalesce("component", key_hash).alias("conflict"))
    )
    return with_preceding_totals(
        grouped, ["conflict"], ["batch_id", *THING], {"place": F.lit(1)}
    ).selectExpr(
        "* EXCEPT (place)",
        f"place DIV {CELL_CLAIMS} AS cell",
        f"place > 0 AND (place + 1) % {CELL_CLAIMS} < 2 AS at_edge",
    )


def _replayed(claims: DataFrame) -> DataFrame:
    cells = claims.repartition("conflict", "cell").sortWithinPartitions(
        "conflict", "cell", "batch_id"
    )
    return cells.mapInArrow(
        partial(_replay_partition, CELL_CLAIMS),
        claims.select(*_JUDGED).schema.toNullable(),
    )


def _replay_partition(
    claims_at_once: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in _chunk_by_group(claims_at_once, chunks):
        yield from _replay_groups(cells)


def _chunk_by_group(
    claims_at_once: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.RecordBatch]]:
    """Yield sorted claims about ``claims_at_once`` at a time, splitting only at cell boundaries."""
    buffer, size = [], 0
    for chunk in filter(len, chunks):
        if size >= claims_at_once:
            key_matches = (
                chunk[name].to_numpy() == buffer[-1][name][-1].as_py()
                for name in ("conflict", "cell")
            )
            if (cell_end := np.count_nonzero(np.logical_and(*key_matches))) < len(
                chunk
            ):
                yield [*buffer, chunk[:cell_end]]
                buffer, size, chunk = [], 0, chunk[cell_end:]
        buffer.append(chunk)
        size += len(chunk)
    if buffer:
        yield buffer


def _replay_groups(chunks: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evaluate batches in order, vectorized across cells: step n processes the nth batch of every cell."""
    claims = pa.Table.from_batches(chunks).combine_chunks()
    cell, batch, resource = (
        _factorize(claims, "conflict", "cell", *cols)
        for cols in ([], ["batch_id"], THING)
    )
    units, free, requested, was_rejected = (
        claims[name].to_numpy() for name in ("units", "free", "asked", "rejected")
    )
    rejected, undecided = (
        np.bincount(batch, flag) > 0
        for flag in (was_rejected, claims["at_edge"].to_numpy())
    )
    must_hold, can_hold = np.zeros((2, len(claims)), bool)
    consumed, released = np.zeros((2, len(claims)), np.int64)

    batch_rank = batch - batch[np.searchsorted(cell, cell)]
    for idx in np.split(np.argsort(batch_rank), np.bincount(batch_rank).cumsum()[:-1]):
        batch_idx = batch[idx]
        resource_idx = resource[idx]
        claimed = units[idx]
        max_free = free[idx] - consumed[resource_idx]
        min_free = free[idx] - requested[idx] + released[resource_idx]
        must_hold[idx] = guaranteed = np.where(
            claimed > 0, min_free >= claimed, max_free <= 0
        )
        can_hold[idx] = feasible = np.where(
            claimed > 0, max_free >= claimed, min_free <= 0
        )
        rejected[batch_idx[~feasible]] = undecided[batch_idx[~guaranteed]] = True
        consumed[resource_idx] += claimed * ~(
            rejected[batch_idx] | undecided[batch_idx]
        )
        released[resource_idx] += claimed * (rejected[batch_idx] & ~was_rejected[idx])

    holds = pa.array(must_hold, mask=can_hold & ~must_hold)
    yield from pa.table(
        [*claims.select(_CLAIM).columns, rejected[batch], holds], _JUDGED
    ).to_batches()


def _factorize(claims: pa.Table, *columns: str) -> np.ndarray:
    """Encode each distinct combination of ``columns`` as an integer, numbered in order of first appearance."""
    codes = pd.DataFrame(
        {
            name: claims[name].combine_chunks().dictionary_encode().indices
            for name in columns
        }
    )
    return codes.groupby(list(columns), sort=False).ngroup().to_numpy()
