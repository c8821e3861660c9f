"""Positions and running totals, without ever sorting a whole table or a whole group in one task."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.workspace import checkpoint, get_shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 50_000
# At or below this row count, the overhead of slicing outweighs the reduction in skew.
UNSLICED_ROWS = 10_000

# Number of low bits in which ``monotonically_increasing_id`` stores a row's position within its partition.
_POSITION_BITS = 33
_EXACT_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Maps output name to (aggregate function, input column). The function must also merge its own partial results.
Measures = Mapping[str, tuple[Callable[..., Column], Column]]


def head_rows(df: DataFrame, n: int = 5, order: str = "row_ord") -> DataFrame:
    """Return the first ``n`` rows."""
    return df.orderBy(order).limit(n)


def tail_rows(df: DataFrame, n: int = 5, order: str = "row_ord") -> DataFrame:
    """Return the last ``n`` rows in their original order."""
    return head_rows(df.orderBy(F.desc(order)).limit(n), n, order)


def head_and_tail_rows(df: DataFrame, n: int = 5, order: str = "row_ord") -> DataFrame:
    """Return the first ``n`` rows followed by the last ``n``, labeled by ``side``."""
    head = head_rows(df, n, order).select(F.lit("head").alias("side"), "*")
    tail = tail_rows(df, n, order).select(F.lit("tail").alias("side"), "*")
    return head.union(tail).orderBy("side", order)


def sort_desc(df: DataFrame, by: str, tie_break: str) -> DataFrame:
    """Sort in descending order of ``by`` and add a 1-based ``position`` column."""
    return number_rows(df, [F.desc(by), tie_break], "position", start=1)


def reindex_rows(df: DataFrame, order: str = "row_ord") -> DataFrame:
    """Add a contiguous, 0-based ``row_index`` that follows the original row order."""
    return number_rows(df, [order], "row_index")


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_col: str, start: int = 0
) -> DataFrame:
    """Sort the rows and add a global row number.

    Each sorted partition is numbered from 0 and then offset by the row counts of the preceding
    partitions. The checkpoint keeps the sampled partition boundaries stable between the two steps.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=start,
        )
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    )


def range_bucket(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Return a 0-based bucket index from approximate quantiles of ``column``. Intended for a small ``num_buckets``."""
    if num_buckets < 1:
        raise ValueError(f"Rows cannot be cut into {num_buckets} ranges.")
    quantiles = [index / num_buckets for index in range(1, num_buckets)]
    bounds = (
        df.agg(F.percentile_approx(column, quantiles)).first()[0] if quantiles else None
    )
    return sum(
        ((F.col(column) > bound).cast("int") for bound in bounds or []), F.lit(0)
    )


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    For the first row of a group, sums are 0 and maxima are null. ``order`` must be unique within a group.

    A plain window would send a skewed group to one task. Instead, rows are split into roughly equal
    ranges (slices) by ``keys`` and ``order``. The window runs within each slice, and subtotals are carried
    forward for groups that span a boundary. ``df`` is read several times, so pass a scan or a checkpoint.
    """
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    if bounds := _sample_boundaries(df, [*keys, *order]):
        sliced = _with_prior_slice_totals(
            *_slice(df, [*keys, *order], bounds), keys, measures
        )
        prior_totals = {name: F.col(name) for name in measures}
    else:
        sliced, prior_totals = df.withColumn("_slice", F.lit(0)), dict.fromkeys(
            measures, F.lit(None)
        )

    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = {
        name: agg_func(value).over(window)
        for name, (agg_func, value) in measures.items()
    }
    totals = {
        name: F.zeroifnull(slice_totals[name]) + F.zeroifnull(prior_totals[name])
        for name in sums
    }
    totals |= {
        name: F.greatest(slice_totals[name], prior_totals[name])
        for name in maxima or {}
    }
    return sliced.withColumns(totals).drop("_slice")


def _sample_boundaries(df: DataFrame, order: Sequence[str]) -> list[str]:
    """Sample up to ``MAX_SLICES`` slice boundaries from the ``order`` columns, sorted and serialized as JSON."""
    row_count = df.count()
    if row_count <= UNSLICED_ROWS:
        return []
    sample_size = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_SLICES // 2,
        row_count,
    )
    sample = (
        df.select(F.struct(*order).alias("cut"))
        .sample(sample_size / row_count, seed=0)
        .limit(MAX_SLICES)
    )
    sorted_bounds = sample.selectExpr(
        "sort_array(collect_set(cut)) AS cuts"
    ).selectExpr("explode(cuts) AS cut")
    return [
        bound
        for (bound,) in sorted_bounds.select(
            F.to_json("cut", _EXACT_TIMESTAMPS)
        ).collect()
    ]


def _slice(
    df: DataFrame, order: Sequence[str], bounds: list[str]
) -> tuple[DataFrame, Column]:
    """Add ``_slice``, the number of boundaries at or below a row's sort key. Also return the slice's upper bound.

    The binary search is unrolled into one projection per level to keep it in whole-stage codegen.
    """
    sort_key_type = df.select(*order).schema.toNullable()

    def get_slice_bound(json_bounds: list[str]) -> Column:
        bounds_array = F.from_json(
            F.lit(f"[{','.join(json_bounds)}]"),
            ArrayType(sort_key_type),
            _EXACT_TIMESTAMPS,
        )
        return F.get(bounds_array, "_slice")

    sliced = df.withColumns(
        {"_place": F.struct(*order).cast(sort_key_type), "_slice": F.lit(0)}
    )
    left_child = F.expr("2 * _slice")
    sort_key = F.col("_place")
    for level in reversed(range(len(bounds).bit_length())):
        pivot = get_slice_bound(bounds[2**level - 1 :: 2 ** (level + 1)])
        sliced = sliced.withColumn(
            "_slice", left_child + F.when(pivot <= sort_key, 1).otherwise(0)
        )
    # The explode blocks predicate pushdown. A pushed-down filter expression would double in size at each level.
    return sliced.withColumn("_slice", F.explode(F.array("_slice"))).drop(
        "_place"
    ), get_slice_bound(bounds)


def _with_prior_slice_totals(
    sliced: DataFrame, upper_bound: Column, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Add each measure aggregated over the group's rows in earlier slices, or null if there are none."""
    group = F.struct(*keys, F.lit(0))
    last_group = F.when(
        upper_bound.isNotNull(),
        F.struct(*(upper_bound[key].alias(key) for key in keys), F.lit(0)),
    )
    # Only a slice's last group can continue into the next slice, so the broadcast has one row per slice.
    subtotals = sliced.groupBy("_slice").agg(
        *(
            agg_func(F.when(group == last_group, value)).alias(name)
            for name, (agg_func, value) in measures.items()
        )
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    prior_totals = subtotals.withColumn("_group", last_group).select(
        "_group",
        F.expr("_slice + 1 AS _into"),
        *(
            agg_func(name).over(cumulative_window).alias(name)
            for name, (agg_func, _) in measures.items()
        ),
    )
    join_condition = F.expr("_slice = _into") & (group == F.col("_group"))
    return sliced.join(F.broadcast(prior_totals), join_condition, "left").drop(
        "_group", "_into"
    )
