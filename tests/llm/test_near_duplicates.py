"""Test weighted MinHash clustering against brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import make_edge_case_rows, documents, replace_words, generate_text
from tests.support import assert_same_rows, read_table_rows
from tillhouse.llm import near_duplicates, queries
from tillhouse.llm.arrays import mix64
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillhouse.llm.shingles import WeightedSampler, fit_tf_idf


def compute_tf_idf_weights(texts, rare_share=SimilarityConfig.rare_share):
    tokenized = [(text or "").lower().split() for text in texts]
    term_freqs = [
        Counter(" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    doc_freqs = Counter(shingle for counts in term_freqs for shingle in counts)
    idf = {
        shingle: 1 + math.log(len(texts) / max(n, rare_share * len(texts)))
        for shingle, n in doc_freqs.items()
    }
    return [
        {shingle: count * idf[shingle] for shingle, count in counts.items()}
        for counts in term_freqs
    ]


def weighted_jaccard(a, b):
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap and overlap / (sum(a.values()) + sum(b.values()) - overlap)


def cluster_brute_force(rows, rare_share=SimilarityConfig.rare_share):
    ids, texts = zip(*rows)
    neighbours = defaultdict(list)
    for (a, weights_a), (b, weights_b) in combinations(
        zip(ids, compute_tf_idf_weights(texts, rare_share)), 2
    ):
        if weighted_jaccard(weights_a, weights_b) >= 0.8 - 1e-9:
            neighbours[a].append(b)
            neighbours[b].append(a)
    cluster_ids = {}
    for root_id in sorted(ids):
        stack = [root_id]
        while stack:
            cluster_ids.setdefault(doc_id := stack.pop(), root_id)
            stack += neighbours.pop(doc_id, [])
    return cluster_ids


def test_tf_idf_weights_and_similarities_use_corpus_wide_frequencies(spark):
    prefix = generate_text(0, 30)
    texts = [
        (
            f"{prefix} {generate_text(n, 10)}"
            if n % 3
            else f"{generate_text(n % 50, 9)} " * (1 + n % 4)
        )
        for n in range(600)
    ]
    model = fit_tf_idf(documents(spark, enumerate(texts)).repartition(3))
    expected_weights = compute_tf_idf_weights(texts)
    for shift in (1, 150):
        expected = [
            weighted_jaccard(a, b)
            for a, b in zip(expected_weights, expected_weights[shift:])
        ]
        assert model.similarity(
            pa.array(texts[:-shift]), pa.array(texts[shift:])
        ) == pytest.approx(expected)
    assert len(model.common) == 26


@pytest.mark.parametrize("size", [3, 40, 3000])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(128)
    errors = []
    for _ in range(25):
        shingles = np.sort(
            mix64(rng.integers(0, 2**63, size, np.uint64)) >> 17
        ).astype(np.int64)
        left = rng.lognormal(size=size)
        right = left * rng.choice([0.2, 1, 1, 3], size)
        samples = sampler.sample(
            np.tile(shingles, 2),
            np.concatenate([left, right]),
            np.array([0, size, 2 * size]),
        )
        errors.append(
            np.mean(samples[0] == samples[1])
            - np.minimum(left, right).sum() / np.maximum(left, right).sum()
        )
    assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.06


def test_clusters_match_brute_force_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_GROWTH", 4)
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 100)
    chain_start = generate_text(3, 150)
    variants = [
        replace_words(base_text, rng.sample(range(150), 2 + n % 3), f"c{n}")
        for n in range(240)
    ]
    partial_matches = [f"{passage} {generate_text(100 + n, 20)}" for n in range(120)]
    chain = [replace_words(chain_start, range(0, 6 * n, 6), "step") for n in range(24)]
    texts = [*variants, *partial_matches, *chain, *[generate_text(4, 50)] * 200]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))

    expected = cluster_brute_force(rows, rare_share=0.5)
    assert len({expected[doc_id] for doc_id, text in rows if text in chain}) == 1
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(rare_share=0.5)
        ),
        expected.items(),
    )


def test_deduplicating_edge_cases_keeps_one_row_per_cluster_and_all_columns(spark):
    long_duplicate = (
        70,
        replace_words(generate_text(0, 60_000), range(0, 60_000, 500), "new").upper(),
    )
    df = documents(spark, [*make_edge_case_rows(), long_duplicate])
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (0, 4, 5, 6, *range(8, 13), -5, 2**62, None)],
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_clusters_match_brute_force(spark, sample):
    expected = cluster_brute_force(
        [(row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")]
    )
    assert_same_rows(queries.duplicate_classes(spark, sample), expected.items())
