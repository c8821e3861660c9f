import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from tillhouse.operators import admission, components
from tillhouse.session import settings

CLAIMS_SCHEMA = (
    "batch_id bigint, resource string, key bigint, free bigint, units bigint"
)


def compute_expected_failures(claims):
    batches = defaultdict(list)
    allocated = Counter()
    failed = []
    for claim in sorted(claims):
        batches[claim[0]].append(claim)
    for batch in batches.values():
        available = {claim: claim[3] - allocated[claim[1:3]] for claim in batch}
        violations = [
            claim[:3]
            for claim, free in available.items()
            if (free < claim[4] if claim[4] else free > 0)
        ]
        failed += violations
        if not violations:
            allocated.update({claim[1:3]: claim[4] for claim in available})
    return failed


def failed_claims(spark, claims):
    df = make_df(spark, CLAIMS_SCHEMA, claims).selectExpr(
        "*", "'' AS text", "0 AS origin"
    )
    stock_df = (
        df.filter("resource = 'stock'").select(*admission.THING, "free").distinct()
    )
    return admission.failed_claims(df.withColumn("free", F.lit(1)), stock_df).select(
        "batch_id", "resource", "key"
    )


def assert_matches_sequential_admission(spark, claims):
    assert_same_rows(failed_claims(spark, claims), compute_expected_failures(claims))


def bad_row(batch):
    return batch, "row", batch, 1, 2


def make_claim_chains(count, length):
    """Build interleaved claim chains in which each batch shares one key with the previous and one with the next."""
    links = [(chain, link) for chain in range(count) for link in range(length)]
    return [
        (i * count + chain, "order", 10**6 * chain + key, 1, 1)
        for chain, i in links
        for key in (i, i + 1)
    ]


@pytest.fixture
def passes(monkeypatch) -> list[list[int]]:
    """Record the number of claims per cell for each replay pass."""
    original_replay = admission._replayed
    cell_sizes = []

    def replay_spy(claims_df):
        cell_sizes.append(
            [
                row["count"]
                for row in claims_df.groupBy("conflict", "cell").count().collect()
            ]
        )
        return original_replay(claims_df)

    monkeypatch.setattr(admission, "_replayed", replay_spy)
    return cell_sizes


@pytest.mark.parametrize("cell_claims", [25, admission.CELL_CLAIMS])
def test_conflicting_batches_match_sequential_admission(
    spark, thin_slices, monkeypatch, cell_claims
):
    monkeypatch.setattr(admission, "CELL_CLAIMS", cell_claims)
    rng = random.Random(cell_claims)
    claims = []
    for batch in range(80):
        claims.append(
            (batch, "order", rng.randrange(70), 1, rng.choice([0, 1, 1, 1, 1, 2]))
        )
        claims += [
            (batch, "stock", key, key, rng.choice([1, 1, 2, 4]))
            for key in rng.sample(range(20), 2)
        ]
    claims += map(bad_row, set(rng.choices(range(80), k=10)))
    assert_matches_sequential_admission(spark, claims)


def test_independent_chains_resolve_in_parallel_in_one_pass(spark, passes):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_sequential_admission(
            spark, make_claim_chains(count=20, length=200)
        )
    # The keys at both ends of each chain are uncontended.
    assert passes == [[400 - 2] * 20]


def test_chain_exceeding_cell_limit_resolves_in_chunks(spark, monkeypatch, passes):
    monkeypatch.setattr(admission, "CELL_CLAIMS", 100)
    assert_matches_sequential_admission(spark, make_claim_chains(count=1, length=150))
    assert max(map(max, passes)) <= 100 and len(passes) <= 4


def test_partition_chunks_are_bounded_and_do_not_split_cells():
    group_keys = [
        (conflict, i // 10) for conflict in range(30) for i in range(conflict)
    ]
    claims = pa.table(dict(zip(("conflict", "cell"), zip(*group_keys))))
    chunks = [
        pa.Table.from_batches(chunk)
        for chunk in admission._chunk_by_group(10, iter(claims.to_batches(4)))
    ]
    assert pa.concat_tables(chunks) == claims and max(map(len, chunks)) < 2 * 10 + 4
    assert sum(
        len(chunk.group_by(["conflict", "cell"]).aggregate([])) for chunk in chunks
    ) == len(set(group_keys))


def test_conflict_groups_spanning_blocks_and_arrow_batches_are_not_split(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(admission, "CELL_CLAIMS", 30)
    monkeypatch.setattr(components, "BLOCK_EDGES", 50)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_sequential_admission(
            spark, make_claim_chains(count=12, length=10)
        )
    assert passes == [[20 - 2] * 12]


def test_query_planning_scales_to_many_passes(spark, monkeypatch):
    monkeypatch.setattr(admission, "CELL_CLAIMS", 4)
    assert_matches_sequential_admission(spark, make_claim_chains(count=1, length=12))


def test_oversubscribed_hot_key_is_split_across_cells_and_resolves_in_few_passes(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(admission, "CELL_CLAIMS", 200)
    rng = random.Random(1)
    claims = [
        (batch, "stock", 0, 3001, rng.choice([2, 2, 3, 7])) for batch in range(3000)
    ]
    claims += [
        (batch, "stock", 1 + batch // 7, 9, rng.choice([1, 2])) for batch in range(3000)
    ]
    assert_matches_sequential_admission(
        spark, [*claims, *map(bad_row, range(0, 3000, 50))]
    )
    assert len(passes[0]) > 20 and max(map(max, passes)) <= 200 and len(passes) <= 5


def test_independently_invalid_batches_are_not_replayed(spark, passes):
    orphans = [(batch, "order", batch, 1, 0) for batch in range(50, 100)]
    assert_matches_sequential_admission(spark, [*map(bad_row, range(50)), *orphans])
    assert not passes


def test_batch_exceeding_cell_limit_is_atomic(spark, monkeypatch):
    monkeypatch.setattr(admission, "CELL_CLAIMS", 10)
    claims = [
        (batch, "item", key, 1, 1) for batch in (2, 3, 4) for key in range(45 - batch)
    ]
    assert_matches_sequential_admission(spark, [(1, "item", 42, 1, 1), *claims])


def test_rejected_order_leaves_stock_for_later_smaller_order(spark):
    claims = [
        (1, "stock", 7, 5, 3),
        (2, "stock", 7, 5, 3),
        (3, "stock", 7, 5, 2),
        (4, "stock", 7, 5, 1),
    ]
    assert_same_rows(failed_claims(spark, claims).select("batch_id"), [(2,), (4,)])
