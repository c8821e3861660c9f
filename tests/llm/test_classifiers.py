"""Test the quality and toxicity classifiers: gradients, training data sampling and holdout accuracy."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import make_edge_case_rows, documents, replace_words, generate_text
from tests.support import make_df, get_query_plan, read_table_rows, collect_tuples
from tillhouse.llm import quality, queries, toxicity, training
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.languages import LanguageIdentifier
from tillhouse.llm.training import SampleLimit, labelled_sample
from tillhouse.session import settings

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EMPTY_LANGUAGE_IDENTIFIER = LanguageIdentifier([], np.zeros((0, 1), np.uint8))
# Synthetic word stem used as a placeholder for an insult.
TOXIC_WORD = "zwxqv"
TARGETS = np.arange(120, dtype=np.float32) // 3 % 2


@pytest.fixture(scope="module")
def quality_model():
    texts = [
        generate_text(seed, 60).replace(" ", " " if is_good else "## ")
        for seed, is_good in enumerate(TARGETS)
    ]
    return quality.fit_quality_model(pa.array(texts), TARGETS, steps=40)


@pytest.fixture(scope="module")
def toxicity_model():
    texts = [
        replace_words(generate_text(seed, 130), [seed] * int(is_toxic), TOXIC_WORD)
        for seed, is_toxic in enumerate(TARGETS)
    ]
    return toxicity.fit_toxicity_model(
        pa.array(texts), TARGETS, EMPTY_LANGUAGE_IDENTIFIER, steps=150
    )


def assert_gradients_match_finite_differences(weights, compute_loss_and_gradients):
    rng = np.random.default_rng(1)
    weights = {
        name: values + rng.normal(0, 0.05, values.shape)
        for name, values in weights.items()
    }
    _, gradients = compute_loss_and_gradients(weights)
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss_and_gradients(weights | {name: weights[name] + sign * step})[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-13
        ), name


def compute_holdout_positive_rates(
    predictions_df, sf_dir, label_col, num_folds, holdout_fold
):
    """Return the false positive rate and true positive rate on held-out documents."""
    true_labels = {
        row["doc_id"]: row[label_col] for row in read_table_rows(sf_dir, "labels")
    }
    rows = predictions_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == holdout_fold)
        and 0 <= row.score <= 1
        for row in rows
    )
    return [
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == v
            ]
        )
        for v in (0, 1)
    ]


def test_quality_gradients_match_finite_differences(quality_model):
    windows = np.random.default_rng(0).integers(0, 257, (20, 12, quality.FILTER_WIDTH))
    assert_gradients_match_finite_differences(
        quality_model.weights,
        lambda w: quality.compute_loss_and_gradients(w, windows, TARGETS[:4]),
    )


def test_toxicity_gradients_match_finite_differences(toxicity_model):
    indices, offsets = toxicity.embedding_indices(
        pa.array([generate_text(seed, 1 + 9 * seed) for seed in range(4)])
    )

    def compute_loss_and_gradients(weights):
        loss, gradients, vector_gradients = toxicity.loss_gradients(
            weights, indices, offsets, TARGETS[:4]
        )
        np.add.at(
            embedding_gradient := np.zeros_like(weights["embedding"]),
            indices,
            vector_gradients,
        )
        return loss, gradients | {"embedding": embedding_gradient}

    assert_gradients_match_finite_differences(
        toxicity_model.weights, compute_loss_and_gradients
    )


def test_chunks_cover_every_text_window():
    offsets = sizes_to_offsets([0, 3, 128, 129, 248, 249, 5000])
    doc_indices, starts = quality.compute_chunk_starts(offsets)
    for doc_index, (doc_start, doc_end) in enumerate(zip(offsets, offsets[1:])):
        chunk_starts = starts[doc_indices == doc_index]
        assert chunk_starts[0] == doc_start and chunk_starts[-1] == max(
            doc_start, doc_end - quality.CHUNK_BYTES
        )
        assert np.all(
            np.diff(chunk_starts) <= quality.CHUNK_BYTES - quality.FILTER_WIDTH + 1
        )


def test_detects_low_quality_and_toxic_text_after_clean_prefix(
    quality_model, toxicity_model
):
    prefix = generate_text(500, 5000)
    good_score, bad_score = quality_model.probabilities(
        pa.array([prefix, prefix + generate_text(501, 30_000).replace(" ", "## ")])
    )
    clean_score, toxic_score = toxicity_model.probabilities(
        pa.array([prefix, f"{prefix} {TOXIC_WORD.upper()}ish!"])
    )
    assert good_score > 0.7 > 0.5 > bad_score and clean_score < 0.5 < toxic_score


def test_calibrates_thresholds_per_language_with_global_fallback():
    language_ids = np.arange(120) % 2
    logits = np.where(TARGETS == 1, 2.0, -2.0) + 5 * language_ids
    low, high, fallback = thresholds = toxicity.calibrate_thresholds(
        logits, TARGETS, language_ids, 3
    )
    assert (
        np.array_equal(logits >= thresholds[language_ids], TARGETS == 1)
        and low < fallback < high
    )


@pytest.mark.parametrize("sampled", [12, 60, 4000])
def test_thresholds_reflect_overall_class_prior_regardless_of_sample_size(
    spark, sampled
):
    # The texts differ only in punctuation, so their scores can only reflect the toxic class prior.
    docs_df = documents(spark, [(n, "the same words" + "!" * n) for n in range(1000)])
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, 0, int(n % 10 == 0)) for n in range(1000)]
    )
    model = toxicity.train_toxicity_model(
        docs_df,
        labels_df,
        EMPTY_LANGUAGE_IDENTIFIER,
        bound=SampleLimit(documents=sampled),
        steps=5,
    )
    expected = toxicity.FALSE_NEGATIVE_COST / (toxicity.FALSE_NEGATIVE_COST + 9)
    assert model.probabilities(pa.array(["the same words"]))[0] == pytest.approx(
        expected, abs=0.015
    )


def test_calibration_does_not_shuffle_text_and_matches_with_or_without_broadcast(
    spark, monkeypatch
):
    docs_df = documents(
        spark,
        [
            (n, replace_words(generate_text(n, 30), [3] * (n % 2), TOXIC_WORD))
            for n in range(90)
        ],
    )
    labels_df = make_df(spark, "doc_id int, toxic int", [(n, n % 2) for n in range(60)])
    original_collect = type(docs_df).collect
    plans = []
    thresholds = []
    monkeypatch.setattr(
        type(docs_df),
        "collect",
        lambda df: plans.append(get_query_plan(df)) or original_collect(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for broadcast_rows in (0, 100):
            monkeypatch.setattr(
                "tillhouse.operators.joins.BROADCAST_ROWS", broadcast_rows
            )
            model = toxicity.train_toxicity_model(
                docs_df,
                labels_df,
                EMPTY_LANGUAGE_IDENTIFIER,
                bound=SampleLimit(documents=12),
                steps=5,
            )
            thresholds.append(model.thresholds.tolist())
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert (
        shuffle_inputs
        and "text#" not in "".join(shuffle_inputs)
        and thresholds[0] == thresholds[1]
    )


def test_batch_scores_match_individual_scores_for_edge_case_documents(
    spark, quality_model, toxicity_model
):
    rows = make_edge_case_rows()
    for score_fn, model in (
        (quality.score_quality, quality_model),
        (toxicity.score_toxicity, toxicity_model),
    ):
        doc_ids, scores = zip(*collect_tuples(score_fn(documents(spark, rows), model)))
        assert list(doc_ids) == [doc_id for doc_id, _ in rows] and scores[:2] == (0, 0)
        assert scores == pytest.approx(
            [model.probabilities(pa.array([text or ""]))[0] for _, text in rows],
            abs=1e-5,
        )
        assert score_fn(documents(spark, []), model).isEmpty()


def test_quality_filter_preserves_all_columns(spark, quality_model):
    docs_df = documents(
        spark, [(1, generate_text(900, 50)), (2, "a## b## " * 50), (3, None)]
    )
    assert (
        quality.filter_by_quality(docs_df, quality_model).collect()
        == docs_df.collect()[:1]
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, str(n).rjust(100 if n % 2 else 10)) for n in range(202)]
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*((n, n % 2, 0) for n in range(-50, 200)), (200, None, 0), (201, 7, 0)],
    )
    limit = SampleLimit(documents=20, text_bytes=750)
    (texts, targets), (union_texts, _) = (
        labelled_sample(df, labels_df, "quality", limit)
        for df in (docs_df, docs_df.union(docs_df))
    )
    assert (
        texts == union_texts
        and [int(text) % 2 for text in texts.to_pylist()] == targets.tolist()
    )
    assert np.bincount(targets.astype(int)).tolist() == [20, 7]


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(n, 1, 1) for n in range(13)], 0.85, 1)],
)
def test_insufficient_labels_produce_constant_score(spark, labels, low, high):
    docs_df = documents(spark, make_edge_case_rows())
    labels = make_df(spark, LABELS_SCHEMA, labels)
    for model in (
        quality.train_quality_model(docs_df, labels),
        toxicity.train_toxicity_model(docs_df, labels, EMPTY_LANGUAGE_IDENTIFIER),
    ):
        first_score, second_score = model.probabilities(
            pa.array(["some words", "other##words"])
        )
        assert low <= first_score == second_score <= high


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_classifies_holdout_documents_without_label_leakage(
    spark, large_sample, monkeypatch, query, label, folds, fold
):
    def sample_with_leakage_check(docs_df, labels_df, *args):
        assert all(
            zlib.crc32(b"%d" % row.doc_id) % folds != fold
            for row in labels_df.collect()
        )
        return labelled_sample(docs_df, labels_df, *args)

    monkeypatch.setattr(training, "labelled_sample", sample_with_leakage_check)
    false_positive_rate, recall = compute_holdout_positive_rates(
        query(spark, large_sample), large_sample, label, folds, fold
    )
    assert false_positive_rate < 0.03 and recall > 0.88
