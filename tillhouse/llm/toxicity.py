"""Toxicity scoring with a convolutional text classifier (Kim, 2014) and per-language thresholds.

Each word vector is the sum of hashed embeddings of the word and its prefixes, so unseen forms of a
known stem are recognised. Filters of several widths are convolved over all words and max-pooled, so a
single passage can determine the score regardless of text length. One embedding dimension is initialized
with naive Bayes log-count ratios (Li et al., 2017); without this, max pooling needs far more examples to
find the informative words.

The language is always detected from the text, never read from a column.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import training
from tillhouse.llm.arrays import (
    Words,
    sizes_to_offsets,
    mix64,
    ranges,
    iter_text_chunks,
)
from tillhouse.llm.languages import LanguageIdentifier
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.training import SampleLimit, Weights, random_weights, sigmoid
from tillhouse.operators.joins import prefilter_by_keys, with_shuffle_hint

FILTER_WIDTHS = (1, 2, 3)
STEM_CHARS = (4, 5, 7)
# Cost of a false negative relative to a false positive, used in threshold calibration.
FALSE_NEGATIVE_COST = 3

_SLOT_BITS, _DIMENSIONS, _FILTERS = 20, 4, 4
# Embedding index of the padding tokens that separate texts. Its vector is always zero.
_PADDING_SLOT = 2**_SLOT_BITS
_GAP = max(FILTER_WIDTHS)
_CHUNK_BYTES = 2**18
_BATCH_SIZE = 32
_RATE, _EMBEDDING_RATE, _DECAY = 0.02, 0.05, 0.01
# Smooth the labels to avoid overfitting to mislabelled examples.
_LABEL_SMOOTHING = 0.02
_CALIBRATION_STRIDE = 6
# The logit histogram's bin width matches the spacing of the candidate thresholds.
_LOGIT_BIN, _LOGIT_LIMIT = 0.05, 50


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and per-language logit thresholds. The last threshold is for unidentified languages."""

    weights: Weights
    identifier: LanguageIdentifier
    thresholds: np.ndarray

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1, where 0.5 or more is toxic in any language. Texts without words score 0."""
        return make_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double", _CHUNK_BYTES
        )(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute ``score`` for an Arrow array of texts."""
        return sigmoid(
            _compute_logits(self.weights, texts)
            - self.thresholds[self.identifier.predict(texts)[0]]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identifier: LanguageIdentifier,
    label_col: str = "toxic",
    bound: SampleLimit = SampleLimit(),
    steps: int = 400,
) -> ToxicityModel:
    """Train on the documents labelled 1 (toxic) or 0. Duplicate texts count once.

    The network is fitted on a sample limited by ``bound``, and the thresholds on all remaining labelled texts.
    If only one class is present, every text scores close to that class. With no examples, the score is 0.5.
    """
    texts, targets = training.labelled_sample(docs, labels, label_col, bound)
    model = fit_toxicity_model(texts, targets, identifier, steps)
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    return replace(
        model,
        thresholds=_calibrate_on_unseen(
            model, docs, valid_labels, texts.filter(~_holdout_mask(len(texts)))
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates, without a shuffle."""
    return docs.select("doc_id", model.score(F.col("text")).alias("score"))


def fit_toxicity_model(
    texts: pa.Array,
    targets: np.ndarray,
    identifier: LanguageIdentifier,
    steps: int,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the network, holding out every sixth text to calibrate the thresholds."""
    held_out = _holdout_mask(len(texts))
    weights = _fit_network(
        texts.filter(~held_out), targets[~held_out], steps, np.random.default_rng(seed)
    )
    texts = texts.filter(held_out)
    targets = targets[held_out]
    logits, language_ids = np.zeros((2, len(texts)))
    for rows in iter_text_chunks(texts, _CHUNK_BYTES):
        logits[rows], language_ids[rows] = (
            _compute_logits(weights, texts[rows]),
            identifier.predict(texts[rows])[0],
        )
    return ToxicityModel(
        weights,
        identifier,
        calibrate_thresholds(
            logits, targets, language_ids, len(identifier.languages) + 1
        ),
    )


def calibrate_thresholds(
    logits: np.ndarray,
    targets: np.ndarray,
    language_ids: np.ndarray,
    num_languages: int,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the threshold that minimizes the cost-weighted log loss for each language.

    Languages with few examples are shrunk toward the global threshold. ``sample_weights`` is the number of
    examples each row represents.
    """
    candidates = np.linspace(-8, 8, 321)
    margins = candidates - logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)[:, None]
    losses = np.where(
        targets[:, None] == 1,
        FALSE_NEGATIVE_COST * np.logaddexp(0, margins),
        np.logaddexp(0, -margins),
    )
    losses *= np.reshape(sample_weights, (-1, 1))

    def select_threshold(rows: np.ndarray | slice, prior_mean: float) -> float:
        return candidates[
            np.argmin(losses[rows].sum(axis=0) + (candidates - prior_mean) ** 2 / 2)
        ]

    global_threshold = select_threshold(slice(None), 0.0)
    return np.array(
        [
            select_threshold(language_ids == language_id, global_threshold)
            for language_id in range(num_languages)
        ]
    )


def embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices of every word, with padding after each text, and the per-text offsets."""
    words = Words(texts, str.isalnum)
    # Hash each word twice so that a single collision with a toxic word shares only part of its vector.
    word_hashes = words.hashes()
    hashes = np.stack(
        [
            word_hashes,
            mix64(word_hashes),
            *(
                mix64(words.hashes(prefix_len) + np.uint64(prefix_len))
                for prefix_len in STEM_CHARS
            ),
        ]
    )
    word_counts = np.diff(words.bounds)
    offsets = sizes_to_offsets(word_counts + _GAP)
    indices = np.full((len(hashes), offsets[-1]), _PADDING_SLOT, np.int32)
    indices[:, ranges(offsets[:-1], word_counts)] = hashes >> np.uint64(64 - _SLOT_BITS)
    return indices, offsets


def loss_gradients(
    weights: Weights, indices: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return the mean log loss, the gradients of the dense weights, and the gradient of each word vector."""
    vectors, activations = _convolve(weights, indices)
    max_positions = np.stack(
        [
            start + activations[:, start:stop].argmax(axis=1)
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    pooled = activations[np.arange(len(activations)), max_positions].clip(min=0)
    logits = pooled @ weights["output"] + weights["output_bias"]

    grad_logits = (sigmoid(logits) - targets) / len(targets)
    grad_pooled = np.outer(grad_logits, weights["output"]) * (pooled > 0)
    gradients = {
        "output": grad_logits @ pooled,
        "output_bias": grad_logits.sum(keepdims=True),
        "bias": grad_pooled.sum(axis=0),
    }
    grad_vectors = np.zeros_like(vectors)
    for i, width in enumerate(FILTER_WIDTHS):
        filter_slice = slice(i * _FILTERS, (i + 1) * _FILTERS)
        window_positions = max_positions[:, filter_slice, None] + np.arange(width)
        gradients[f"filters{width}"] = np.einsum(
            "tf,tfwd->wdf", grad_pooled[:, filter_slice], vectors[window_positions]
        )
        np.add.at(
            grad_vectors,
            window_positions,
            np.einsum(
                "tf,wdf->tfwd", grad_pooled[:, filter_slice], weights[f"filters{width}"]
            ),
        )
    return (
        float(np.mean(np.logaddexp(0, logits) - targets * logits)),
        gradients,
        grad_vectors[:-_GAP],
    )


def _holdout_mask(num_texts: int) -> np.ndarray:
    """Mark texts to hold out from training, so calibration data remains even if the sample covers every text."""
    return np.arange(num_texts) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1


def _calibrate_on_unseen(
    model: ToxicityModel, docs: DataFrame, labels: DataFrame, train_texts: pa.Array
) -> np.ndarray:
    """Calibrate thresholds on all labelled texts not in ``train_texts``. Only counts are collected to the driver.

    Texts are scored before the join with ``labels`` to avoid shuffling the text column.
    """

    def assign_buckets(texts: pa.Array) -> pa.StructArray:
        bins = np.rint(
            _compute_logits(model.weights, texts).clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
            / _LOGIT_BIN
        )
        fields = [
            values.astype(np.int32)
            for values in (model.identifier.predict(texts)[0], bins)
        ]
        return pa.StructArray.from_arrays(fields, ["language", "bin"])

    train_hashes = pa.array(
        {hashlib.sha256(text.as_buffer()).hexdigest() for text in train_texts},
        pa.string(),
    )
    train_hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"key": train_hashes})
    ).withColumn("seen", F.lit(True))
    labelled_ids_df = labels.select(
        F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id")
    )
    candidates_df = prefilter_by_keys(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        labelled_ids_df,
    )
    flagged_df = candidates_df.withColumn("key", F.sha2("text", 256)).join(
        F.broadcast(train_hashes_df), "key", "left"
    )
    bucket_udf = make_text_udf(
        assign_buckets, "struct<language: int, bin: int>", _CHUNK_BYTES
    )
    bucketed_df = flagged_df.withColumn(
        "place", bucket_udf(F.when(F.col("seen").isNull(), F.col("text")))
    )
    scored_df = bucketed_df.selectExpr(
        "doc_id", "unhex(key) AS key", "int(seen IS NULL) AS unseen", "place.*"
    )
    deduplicated_df = (
        scored_df.join(with_shuffle_hint(labels), "doc_id").drop("doc_id").distinct()
    )
    histogram = (
        deduplicated_df.groupBy("label", "unseen", "language", "bin").count().collect()
    )
    targets, is_unseen, language_ids, bins, counts = (
        np.array(sorted(histogram), np.int64).reshape(-1, 5).T
    )

    # Training uses a larger fraction of the minority class, so reweight to restore the overall class distribution.
    total_counts, unseen_counts = (
        np.bincount(targets, row_counts, minlength=2)
        for row_counts in (counts, counts * is_unseen)
    )
    class_weights = (
        total_counts
        / max(total_counts.sum(), 1)
        * unseen_counts.sum()
        / unseen_counts.clip(min=1)
    )
    sample_weights = counts * is_unseen * class_weights[targets]
    return calibrate_thresholds(
        bins * _LOGIT_BIN, targets, language_ids, len(model.thresholds), sample_weights
    )


def _fit_network(
    texts: pa.Array, targets: np.ndarray, steps: int, rng: np.random.Generator
) -> Weights:
    examples = []
    for rows in iter_text_chunks(texts, _CHUNK_BYTES):
        indices, offsets = embedding_indices(texts[rows])
        examples += np.split(indices, offsets[1:-1], axis=1)
    weights = _initialize_weights(examples, targets, rng)
    optimizer = training.Adam(weights, _RATE, steps)
    smoothed_targets = targets.clip(_LABEL_SMOOTHING, 1 - _LABEL_SMOOTHING)
    for batch in training.balanced_batches(targets, steps, _BATCH_SIZE, rng):
        indices = np.hstack([examples[i] for i in batch])
        offsets = sizes_to_offsets([examples[i].shape[1] for i in batch])
        _, gradients, grad_vectors = loss_gradients(
            weights, indices, offsets, smoothed_targets[batch]
        )
        for name in gradients.keys() - {"bias", "output_bias"}:
            gradients[name] += _DECAY * weights[name]
        optimizer.descend(gradients)
        update_positions = np.flatnonzero(
            (grad_vectors[:, 0] != 0) & (indices[0] != _PADDING_SLOT)
        )
        np.subtract.at(
            weights["embedding"],
            indices[:, update_positions],
            _EMBEDDING_RATE * grad_vectors[update_positions],
        )
    return weights


def _initialize_weights(
    examples: list[np.ndarray], targets: np.ndarray, rng: np.random.Generator
) -> Weights:
    """Initialize the network so the first filter passes log-count ratios to max pooling and the others start small."""
    weights = {
        "embedding": np.zeros((_PADDING_SLOT + 1, _DIMENSIONS), np.float32),
        "bias": np.zeros(len(FILTER_WIDTHS) * _FILTERS, np.float32),
        "output": np.zeros(len(FILTER_WIDTHS) * _FILTERS, np.float32),
        "output_bias": np.full(1, training.single_class_logit(targets), np.float32),
    }
    for width in FILTER_WIDTHS:
        filters = random_weights(rng, width * _DIMENSIONS, _FILTERS)
        weights[f"filters{width}"] = 0.3 * filters.reshape(width, _DIMENSIONS, _FILTERS)
    weights["embedding"][:_PADDING_SLOT, 0] = _log_count_ratios(examples, targets)[
        :_PADDING_SLOT
    ]
    weights["filters1"][0, 0, 0] = weights["output"][0] = 1
    return weights


def _log_count_ratios(examples: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Return a conservative toxic-to-clean log-count ratio for each embedding row, counting distinct words per text."""
    clean_counts, toxic_counts = counts = np.zeros((2, _PADDING_SLOT + 1), np.float32)
    for indices, target in zip(examples, targets):
        np.add.at(
            counts[int(target)],
            indices[:, np.unique(indices[0], return_index=True)[1]],
            np.float32(1),
        )
    class_ratio = (len(targets) - targets.sum()) / max(targets.sum(), 1)
    # Shift both counts by at least one standard deviation to suppress sampling noise.
    return np.log(
        np.maximum(
            class_ratio
            * (toxic_counts - 1.5 * np.sqrt(toxic_counts))
            / (clean_counts + np.sqrt(clean_counts) + 2),
            1,
        )
    )


def _compute_logits(weights: Weights, texts: pa.Array) -> np.ndarray:
    indices, offsets = embedding_indices(texts)
    pooled = np.maximum.reduceat(
        _convolve(weights, indices)[1], offsets[:-1], axis=1
    ).clip(min=0)
    logits = weights["output"] @ pooled.astype(float) + weights["output_bias"]
    return np.where(np.diff(offsets) > _GAP, logits, -np.inf)


def _convolve(weights: Weights, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word vectors and each filter's activation at each position. Windows starting on padding are zeroed."""
    vectors = np.pad(
        weights["embedding"].take(indices, axis=0).sum(axis=0), ((0, _GAP), (0, 0))
    )
    activations_by_width = [
        sum(
            tap.T @ vectors[offset : offset - _GAP].T
            for offset, tap in enumerate(weights[f"filters{width}"])
        )
        for width in FILTER_WIDTHS
    ]
    return vectors, (np.vstack(activations_by_width) + weights["bias"][:, None]) * (
        indices[0] != _PADDING_SLOT
    )
