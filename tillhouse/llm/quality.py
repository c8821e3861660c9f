"""Document quality scoring with a byte-level convolutional network.

The UTF-8 bytes of each text are split into overlapping chunks that cover the full text. Each chunk is
embedded, convolved and max-pooled, then passed through a hidden layer to produce a chunk logit. The
sigmoid of the mean chunk logit plus a bias is the probability that the document is high quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import training
from tillhouse.llm.arrays import to_byte_array, ranges
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.training import SampleLimit, Weights, random_weights, sigmoid

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_WIDTH = 4

_PADDING = 256
_DIMENSIONS, _FILTERS, _HIDDEN = 8, 32, 32
_CHUNKS_PER_BATCH = 32
_DOCUMENTS_PER_STEP, _CHUNKS_PER_DOCUMENT = 32, 6


@dataclass(frozen=True)
class QualityModel:
    """A trained document quality classifier."""

    weights: Weights

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null or empty texts score 0."""
        return make_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double"
        )(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute ``score`` for an Arrow array of texts."""
        data, offsets = to_byte_array(texts)
        doc_indices, starts = compute_chunk_starts(offsets)
        pooled = np.empty((len(starts), _FILTERS))
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            pooled[batch] = _convolve(
                self.weights,
                _extract_windows(data, starts[batch], offsets[doc_indices[batch] + 1]),
            ).max(axis=0)
        chunk_logits = _hidden_layer(self.weights, pooled) @ self.weights["vote"]
        logits = (
            np.bincount(doc_indices, chunk_logits) / np.bincount(doc_indices)
            + self.weights["vote_bias"]
        )
        return np.where(np.diff(offsets) > 0, sigmoid(logits), 0.0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    bound: SampleLimit = SampleLimit(),
    steps: int = 600,
) -> QualityModel:
    """Train on a sample, limited by ``bound``, of the documents labelled 1 (high quality) or 0.

    If only one class is present, every text scores close to that class. With no examples, the score is 0.5.
    """
    return fit_quality_model(
        *training.labelled_sample(docs, labels, label_col, bound), steps
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates, without a shuffle."""
    return docs.select("doc_id", model.score(F.col("text")).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(F.col("text")) >= min_score)


def fit_quality_model(
    texts: pa.Array, targets: np.ndarray, steps: int, seed: int = 0
) -> QualityModel:
    """Fit the network. Each step estimates a document's mean logit from a fresh sample of its chunks."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.5, (_PADDING + 1, _DIMENSIONS)).astype(np.float32),
        "filters": random_weights(rng, FILTER_WIDTH * _DIMENSIONS, _FILTERS),
        "hidden": random_weights(rng, _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "vote": np.zeros(_HIDDEN, np.float32),
        "vote_bias": np.full(1, training.single_class_logit(targets), np.float32),
    }
    data, offsets = to_byte_array(texts)
    doc_indices, starts = compute_chunk_starts(offsets)
    chunk_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    optimizer = training.Adam(weights, 0.02, steps)
    for batch in training.balanced_batches(targets, steps, _DOCUMENTS_PER_STEP, rng):
        relative_positions = (
            np.arange(_CHUNKS_PER_DOCUMENT) + rng.random((len(batch), 1))
        ) / _CHUNKS_PER_DOCUMENT
        chunk_indices = (
            (
                chunk_offsets[batch, None]
                + relative_positions * np.diff(chunk_offsets)[batch, None]
            )
            .astype(np.int64)
            .ravel()
        )
        windows = _extract_windows(
            data, starts[chunk_indices], offsets[doc_indices[chunk_indices] + 1]
        )
        optimizer.descend(
            compute_loss_and_gradients(weights, windows, targets[batch])[1]
        )
    return QualityModel(weights)


def compute_chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and start byte of every chunk.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk need padding.
    """
    last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    chunk_counts = 1 - (-last_starts // CHUNK_STRIDE)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    return doc_indices, offsets[doc_indices] + np.minimum(
        ranges(0, chunk_counts) * CHUNK_STRIDE, last_starts[doc_indices]
    )


def compute_loss_and_gradients(
    weights: Weights, windows: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean log loss and its gradients. Each document must have the same number of contiguous chunks."""
    activations = _convolve(weights, windows)
    max_positions = activations.argmax(axis=0)
    pooled = activations.max(axis=0)
    hidden = _hidden_layer(weights, pooled)
    logits = (hidden @ weights["vote"]).reshape(len(targets), -1).mean(
        axis=1
    ) + weights["vote_bias"]

    grad_chunk_logits = np.repeat(
        sigmoid(logits) - targets, len(pooled) // len(targets)
    ) / len(pooled)
    grad_hidden = np.outer(grad_chunk_logits, weights["vote"]) * (1 - hidden**2)
    grad_pooled = grad_hidden @ weights["hidden"].T
    # Max pooling propagates the gradient only to each filter's argmax window.
    argmax_bytes = windows[max_positions, np.arange(len(pooled))[:, None]]
    argmax_inputs = (
        weights["embedding"].take(argmax_bytes, axis=0).reshape(*pooled.shape, -1)
    )
    grad_inputs = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, _DIMENSIONS
    )
    return float(np.mean(np.logaddexp(0, logits) - targets * logits)), {
        "embedding": np.stack(
            [
                np.bincount(argmax_bytes.ravel(), grad, _PADDING + 1)
                for grad in grad_inputs.T
            ],
            axis=1,
        ),
        "filters": np.einsum("cfi,cf->if", argmax_inputs, grad_pooled),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "vote": hidden.T @ grad_chunk_logits,
        "vote_bias": grad_chunk_logits.sum(keepdims=True),
    }


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return sliding byte windows with shape (positions, chunks, ``FILTER_WIDTH``)."""
    byte_indices = starts + np.arange(CHUNK_BYTES)[:, None]
    chunks = np.full(byte_indices.shape, _PADDING)
    if len(data):
        np.copyto(
            chunks, data.take(byte_indices, mode="clip"), where=byte_indices < text_ends
        )
    return sliding_window_view(chunks, FILTER_WIDTH, axis=0)


def _convolve(weights: Weights, windows: np.ndarray) -> np.ndarray:
    inputs = (
        weights["embedding"]
        .take(windows, axis=0)
        .reshape(-1, FILTER_WIDTH * _DIMENSIONS)
    )
    return (inputs @ weights["filters"]).reshape(*windows.shape[:2], _FILTERS)


def _hidden_layer(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
