"""Shared classifier training utilities: size-limited sampling of labelled texts and NumPy optimization helpers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.workspace import materialize

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of documents and bytes of text to sample per class."""

    documents: int = 4000
    text_bytes: int = 16 * 2**20


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, bound: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and their binary labels, in a pseudorandom order that is independent of partitioning.

    Documents whose label is missing or not 0 or 1 are dropped, and texts are deduplicated within each class.
    """
    matched_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).join(docs, "doc_id", "left_semi")
    hashed_labels = matched_labels.withColumn("draw", F.xxhash64("doc_id"))
    sampled_labels = union_all(
        hashed_labels.filter(F.col("label") == value)
        .orderBy("draw")
        .limit(bound.documents)
        for value in (0, 1)
    )
    texts_df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    candidates_df = materialize(
        texts_df.filter(F.octet_length("text") <= bound.text_bytes).withColumn(
            "key", F.md5("text")
        )
    )

    sizes_df = candidates_df.groupBy("label", "key").agg(
        F.expr("min(draw) AS draw"), F.expr("max(octet_length(text)) AS size")
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("draw", "key")
    )
    within_limit_df = sizes_df.withColumn("size", cumulative_bytes).filter(
        F.col("size") <= bound.text_bytes
    )
    sample_df = candidates_df.join(
        within_limit_df, ["label", "key", "draw"], "left_semi"
    ).dropDuplicates(["label", "key"])
    sample = sample_df.toArrow().sort_by(
        [(name, "ascending") for name in ("draw", "key", "label")]
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(
        np.float32
    )


def balanced_batches(
    targets: np.ndarray, steps: int, size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a class-balanced batch of row indices for each step, or nothing if either class is missing."""
    indices_by_class = [np.flatnonzero(targets == value) for value in (0, 1)]
    for _ in range(steps if all(map(len, indices_by_class)) else 0):
        yield np.concatenate(
            [rng.choice(indices, size // 2) for indices in indices_by_class]
        )


def single_class_logit(targets: np.ndarray) -> float:
    """Return the smoothed log-odds if all examples belong to one class, otherwise 0."""
    num_positives = int(targets.sum())
    return (
        float(np.log((num_positives + 1) / (len(targets) - num_positives + 1)))
        if num_positives in (0, len(targets))
        else 0.0
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialize weights that preserve variance for a fan-in of ``shape[0]`` (LeCun normal)."""
    return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._step = 0
        self._moments: Weights = {}

    def descend(self, gradients: Weights) -> None:
        """Apply one in-place update to the weights that have a gradient."""
        learning_rate = self._rate * (1 - self._step / self._steps)
        self._step += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments.setdefault(
                name, np.zeros((2, *gradient.shape), np.float32)
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._step)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._step) / denominator
            )
