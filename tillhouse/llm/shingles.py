"""Word shingling with TF-IDF weights, weighted Jaccard similarity and weighted MinHash sampling.

Texts are lowercased and split on whitespace. A text shorter than the shingle size produces a single
shingle, and all texts without words produce the same shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    sizes_to_offsets,
    mix64,
    ranges,
    offsets_to_row_indices,
    iter_text_chunks,
    window_hashes,
)
from tillhouse.llm.tasks import map_batches

# Bit width of a shingle hash. Packed keys store the text's index within its chunk in the higher bits.
_HASH_BITS = 47
_HASH_MASK = 2**_HASH_BITS - 1
_CHUNK_BYTES = 2**18
_BLOCK_BYTES = 2**23
_VARIATE_BITS = 12
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class TfIdf:
    """Weights each shingle by its term frequency times its inverse document frequency.

    ``common`` holds the sorted hashes of shingles with an entry in ``idf``; all others use ``rare_idf``.
    """

    shingle_words: int
    common: np.ndarray
    idf: np.ndarray
    rare_idf: float

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles, their TF-IDF weights, and the per-text offsets."""
        shingles, counts, offsets = count_shingles(texts, self.shingle_words)
        idf = np.full(len(shingles), self.rare_idf)
        is_common, indices = _search_sorted(self.common, shingles)
        idf[is_common] = self.idf[indices]
        return shingles, counts * idf, offsets

    def similarity(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Return the row-wise weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
        keys = []
        weights = []
        total_weight = np.zeros(len(texts))
        for shingles, shingle_weights, offsets in map(self.weigh, (texts, other_texts)):
            keys.append(offsets_to_row_indices(offsets) << _HASH_BITS | shingles)
            weights.append(shingle_weights)
            total_weight += np.add.reduceat(shingle_weights, offsets[:-1])
        is_shared, indices = _search_sorted(keys[1], keys[0])
        min_weights = np.minimum(weights[0][is_shared], weights[1][indices])
        intersection = np.bincount(
            keys[0][is_shared] >> _HASH_BITS, min_weights, len(texts)
        )
        return intersection / (total_weight - intersection)


def fit_tf_idf(
    docs: DataFrame, shingle_words: int = 5, rare_share: float = 0.02
) -> TfIdf:
    """Fit shingle IDF weights on the full corpus: ``idf = 1 + ln(num_docs / doc_freq)``.

    Document frequency is floored at ``rare_share`` of the documents. Otherwise a cluster of near
    duplicates would downweight the very shingles that identify them as duplicates. The floor also caps
    the IDF table size at the mean shingles per text divided by ``rare_share``, regardless of corpus size.

    The first pass finds candidate shingles that may exceed the floor, and the second counts them exactly.
    This avoids shuffling rare shingles, which are the vast majority.
    """
    texts_df = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    num_docs = max(texts_df.count(), 1)
    min_doc_freq = max(rare_share * num_docs, 1)

    def aggregate_frequencies(count_func: partial, threshold: float) -> pa.Table:
        grouped = map_batches(
            texts_df, count_func, "shingle bigint, holders double"
        ).groupBy("shingle")
        totals_df = grouped.agg(F.sum("holders").alias("holders"))
        return (
            totals_df.filter(F.col("holders") > threshold).toArrow().sort_by("shingle")
        )

    candidates = aggregate_frequencies(
        partial(_count_excess_frequencies, shingle_words, min_doc_freq / num_docs / 2),
        min_doc_freq / 2,
    )
    common = aggregate_frequencies(
        partial(
            _count_exact_frequencies, shingle_words, candidates["shingle"].to_numpy()
        ),
        min_doc_freq,
    )
    idf = 1 + np.log(num_docs / common["holders"].to_numpy())
    return TfIdf(
        shingle_words,
        common["shingle"].to_numpy(),
        idf,
        1 + float(np.log(num_docs / min_doc_freq)),
    )


def count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts, and the per-text offsets."""
    words = Words(texts, lambda char: not char.isspace())
    word_counts = np.diff(words.bounds)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, shingle_words))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingles_per_text = np.diff(padded_offsets) - shingle_words + 1
    shingles = (
        mix64(
            window_hashes(hashes, shingle_words)[
                ranges(padded_offsets[:-1], shingles_per_text)
            ]
        ).view(np.int64)
        & _HASH_MASK
    )
    keys, counts = np.unique(
        offsets_to_row_indices(sizes_to_offsets(shingles_per_text)) << _HASH_BITS
        | shingles,
        return_counts=True,
    )
    return (
        keys & _HASH_MASK,
        counts,
        np.searchsorted(keys >> _HASH_BITS, np.arange(len(texts) + 1)),
    )


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
    A shingle's three random variates come from lookup tables, each indexed by a separate bit range of its hash.
    """

    def __init__(self, num_samples: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = (2**_VARIATE_BITS, num_samples)
        self._r = rng.gamma(2, size=shape).astype(np.float32)
        self._log_c = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self._beta = rng.random(shape, np.float32)

    def sample(
        self, shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's signature: one hash per sample, of the selected shingle and its quantized log weight."""
        sample_indices = np.arange(self._r.shape[1])
        r_row, c_row, beta_row = (
            shingles >> i * _VARIATE_BITS & 2**_VARIATE_BITS - 1 for i in range(3)
        )
        log_weights = np.log(weights).astype(np.float32)[:, None]
        min_log_a = np.full((len(offsets) - 1, len(sample_indices)), np.inf, np.float32)
        selected_shingles, levels = np.zeros((2, *min_log_a.shape), np.int64)
        for text_index, (start, stop) in enumerate(
            zip(offsets.tolist(), offsets[1:].tolist())
        ):
            for batch_start in range(start, stop, _SHINGLES_PER_BATCH):
                batch = slice(batch_start, min(batch_start + _SHINGLES_PER_BATCH, stop))
                r = self._r.take(r_row[batch], axis=0)
                beta = self._beta.take(beta_row[batch], axis=0)
                # level = floor(ln weight / r + beta) and ln a = ln c - r * (level - beta + 1), computed in place.
                level = log_weights[batch] / r
                level += beta
                np.floor(level, out=level)
                log_a = np.subtract(beta, level, out=beta)
                log_a -= 1
                log_a *= r
                log_a += self._log_c.take(c_row[batch], axis=0, out=r, mode="clip")
                min_rows = log_a.argmin(axis=0)
                improved = np.flatnonzero(
                    log_a[min_rows, sample_indices] < min_log_a[text_index]
                )
                min_rows = min_rows[improved]
                min_log_a[text_index, improved], levels[text_index, improved] = (
                    log_a[min_rows, improved],
                    level[min_rows, improved],
                )
                selected_shingles[text_index, improved] = shingles[
                    batch_start + min_rows
                ]
        return mix64(
            selected_shingles.view(np.uint64) + levels.view(np.uint64) * GOLDEN_RATIO_64
        )


def _search_sorted(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``wanted`` in ``sorted_values``, returning a membership mask and the indices of the matches."""
    indices = np.searchsorted(sorted_values, wanted)
    found = np.append(sorted_values, -1)[indices] == wanted
    return found, indices[found]


def _iter_document_frequencies(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the document count, distinct shingles and document frequencies for each block of texts."""
    for batch in batches:
        for block in (
            batch["text"][rows]
            for rows in iter_text_chunks(batch["text"], _BLOCK_BYTES)
        ):
            chunk_shingles = [
                count_shingles(block[rows], shingle_words)[0]
                for rows in iter_text_chunks(block, _CHUNK_BYTES)
            ]
            yield len(block), *np.unique(
                np.concatenate(chunk_shingles), return_counts=True
            )


def _count_excess_frequencies(
    shingle_words: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency in excess of ``share`` of each block.

    A shingle found in ``2 * share`` of all documents has a total excess of at least ``share`` of the corpus.
    """
    for num_docs, shingles, doc_freqs in _iter_document_frequencies(
        shingle_words, batches
    ):
        excess = doc_freqs - share * num_docs
        yield pa.record_batch(
            {"shingle": shingles[excess > 0], "holders": excess[excess > 0]}
        )


def _count_exact_frequencies(
    shingle_words: int, wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, shingles, doc_freqs in _iter_document_frequencies(shingle_words, batches):
        _, indices = _search_sorted(shingles, wanted)
        yield pa.record_batch(
            {"shingle": shingles[indices], "holders": doc_freqs[indices].astype(float)}
        )
