import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_tuples
from tillhouse.operators import medians, ordering
from tillhouse.plans import listings, reports
from tillhouse.session import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_sort_desc_sorts_globally_with_consecutive_positions(spark, sample):
    with settings(spark, NO_COALESCE_CONF):
        rows = reports.sort_desc(spark, sample).collect()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.total_amount, row.order_id))


def test_statuses_are_sorted_by_revenue_descending(spark, awkward):
    revenues = [
        row.total_revenue
        for row in reports.agg_status_revenue(spark, awkward).collect()
    ]
    assert revenues == sorted(revenues, reverse=True)


def test_tail_preserves_row_order(spark, awkward):
    positions = [row.row_ord for row in listings.tail_rows(spark, awkward).collect()]
    assert positions == sorted(positions)


def test_head_and_tail_overlap_in_a_short_table(spark):
    result_df = ordering.head_and_tail_rows(
        make_df(spark, "row_ord bigint", [(30,), (10,), (20,)]), n=2
    )
    assert collect_tuples(result_df) == [
        ("head", 10),
        ("head", 20),
        ("tail", 20),
        ("tail", 30),
    ]


@pytest.mark.parametrize("keys", [["team"], []])
def test_preceding_totals_carry_across_slices_of_hot_key(spark, thin_slices, keys):
    rng = random.Random(3)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [
        (
            turn,
            rng.choice(["hot", None, str(rng.randrange(50))]),
            start + timedelta(microseconds=turn),
            rng.choice([None, -4, turn]),
        )
        for turn in range(1500)
    ]
    points_by_group, expected = defaultdict(list), []
    for turn, team, _, points in rows:
        preceding_points = points_by_group[team if keys else None]
        expected.append(
            (turn, sum(preceding_points), max(preceding_points, default=None))
        )
        preceding_points += [] if points is None else [points]

    df = make_df(
        spark,
        "turn bigint, team string, moment timestamp, points int",
        rng.sample(rows, len(rows)),
    )
    totals_df = ordering.with_preceding_totals(
        df, keys, ["moment"], {"total": F.col("points")}, {"best": F.col("points")}
    )
    assert_same_rows(totals_df.select("turn", "total", "best"), expected)


def test_preceding_totals_can_be_filtered_with_high_partition_count(spark, thin_slices):
    df = spark.range(90_000).selectExpr("id", "id % 3 AS team")
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        totals_df = ordering.with_preceding_totals(
            df, ["team"], ["id"], {"earlier": F.lit(1)}
        )
    assert totals_df.filter("team = 1 AND earlier = id DIV 3").count() == 30_000


@pytest.mark.parametrize("few_values", [0, 100])
@pytest.mark.parametrize("values", [[1, 2, 4, 10], [5, 5, 1], [1, 1, 9, 9], [3.3], []])
def test_median_is_exact_with_both_strategies(spark, values, few_values):
    df = make_df(
        spark, "rating double", [(value,) for value in [*values, None, float("nan")]]
    )
    counts_df = medians.value_counts(df, "rating")
    expected_median = statistics.median(values) if values else None
    assert medians.exact_median(counts_df, few_values) == expected_median
    assert collect_tuples(medians.agg_median(counts_df, few_values)) == [
        (expected_median, len(values))
    ]
