"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are stored
with one bit per language in each slot, so the AND of an n-gram's slots is a bitmask of all languages
that contain it. Hits are counted per language over the full text and corrected for each filter's
false positive rate. The language with the highest score is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    SPACE,
    fold,
    mix64,
    ranges,
    offsets_to_row_indices,
    iter_text_chunks,
    window_hashes,
)
from tillhouse.llm.tasks import map_batches, make_text_udf

UNDETERMINED = "und"
GRAM_SIZES = (3, 5)
MAX_LANGUAGES = 256

# An n-gram is identified by its two slot indices, packed into one integer.
_SLOT_BITS = 21
_GRAM_BITS = 2 * _SLOT_BITS
_CHUNK_BYTES = 2**21


class LanguageIdentifier:
    """Bloom filter classifier for ``languages``. ``masks`` has one row of slots per eight languages."""

    def __init__(self, languages: Sequence[str], masks: np.ndarray):
        self.languages = tuple(languages)
        self.masks = masks
        set_bit_counts = [
            np.count_nonzero(masks[i // 8] & (1 << i % 8))
            for i in range(len(languages))
        ]
        self.false_positive_rates = (
            np.array(set_bit_counts) / (masks.shape[1] + 1)
        ) ** 2

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
        no languages. Ties go to the language with more training documents.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_labels(texts: pa.Array) -> pa.Array:
            lang_indices, scores = self.predict(texts)
            return pa.StructArray.from_arrays(
                [labels.take(lang_indices), scores], ["lang_pred", "score"]
            )

        return make_text_udf(predict_labels, "lang_pred string, score double")(text)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language index and score. The index ``len(languages)`` means ``und``."""
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for text_indices, ngrams in _hash_ngrams(texts):
            first_slots = ngrams >> _SLOT_BITS
            second_slots = ngrams & (2**_SLOT_BITS - 1)
            for row, masks in enumerate(self.masks):
                mask_counts = np.bincount(
                    text_indices * 256 + (masks[first_slots] & masks[second_slots]),
                    minlength=256 * len(texts),
                )
                hits[:, row] += mask_counts.reshape(-1, 256) @ bits
            totals[:, 0] += np.diff(
                np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        scores = (hit_rates - self.false_positive_rates).clip(min=0) / (
            1 - self.false_positive_rates
        )
        lang_indices = np.hstack([scores, np.where(totals, -np.inf, np.inf)]).argmax(
            axis=1
        )
        return lang_indices, scores.max(axis=1, initial=0)


def train_language_identifier(
    docs: DataFrame, documents_per_language: int = 4000, min_doc_fraction: float = 0.002
) -> LanguageIdentifier:
    """Train the filters on the ``text`` of rows with a ``lang`` label. N-grams are counted on the cluster.

    Samples about ``documents_per_language`` texts per language by hash. Each language's filter contains
    the n-grams that occur in at least ``min_doc_fraction`` of its sampled texts.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The filters hold at most {MAX_LANGUAGES} languages.")
    languages = [lang for lang, _ in lang_counts]
    masks = np.zeros((-(-len(lang_counts) // 8), 2**_SLOT_BITS), np.uint8)
    if languages:
        doc_count = F.get(F.lit([float(count) for _, count in lang_counts]), "language")
        indexed = labelled.withColumn(
            "language",
            F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1,
        )
        sample = indexed.filter(
            F.pmod(F.xxhash64("text"), doc_count.cast("bigint"))
            < documents_per_language
        )
        partial_counts = map_batches(
            sample.select("language", "text"),
            _count_ngrams,
            "language int, gram bigint, texts bigint",
        )
        doc_freqs = partial_counts.groupBy("language", "gram").agg(
            F.sum("texts").alias("texts")
        )
        slots = _collect_filter_slots(
            doc_freqs.filter(
                F.col("texts")
                >= min_doc_fraction * F.least(doc_count, F.lit(documents_per_language))
            )
        )
        masks[slots["row"].to_numpy(), slots["slot"].to_numpy()] = slots[
            "mask"
        ].to_numpy()
    return LanguageIdentifier(languages, masks)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates, without a shuffle."""
    return docs.select(
        "doc_id", identifier.identify(F.col("text")).alias("found")
    ).select("doc_id", "found.*")


def keep_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Filter to rows whose predicted language is in ``wanted`` and scores at least ``min_score``.

    Any language is accepted by default. All columns are preserved.
    """
    is_wanted = np.array(
        [wanted is None or lang in wanted for lang in identifier.languages] + [False]
    )

    def passes_filter(texts: pa.Array) -> pa.Array:
        lang_indices, scores = identifier.predict(texts)
        return pa.array(is_wanted[lang_indices] & (scores >= min_score))

    return docs.filter(make_text_udf(passes_filter, "boolean")(F.col("text")))


def _collect_filter_slots(ngrams: DataFrame) -> pa.Table:
    """Collect the slots set by at least one language. The result size is bounded by the filter size."""
    slots = F.array(
        F.shiftright("gram", _SLOT_BITS), F.col("gram").bitwiseAND(2**_SLOT_BITS - 1)
    ).cast("array<int>")
    lang_slots = ngrams.select(
        "language",
        F.shiftright("language", 3).alias("row"),
        F.explode(slots).alias("slot"),
    )
    return (
        lang_slots.groupBy("row", "slot")
        .agg(F.expr("bit_or(shiftleft(1, language % 8)) AS mask"))
        .toArrow()
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for each n-gram size, over lowercased letters and the spaces around words."""
    code_points, offsets, _ = fold(texts, str.isalpha)
    padded = np.insert(code_points, 0, SPACE)
    text_indices = offsets_to_row_indices(offsets)
    for size in GRAM_SIZES:
        tail_lengths = np.minimum(np.diff(offsets), size - 2)
        in_bounds = np.ones(len(code_points), bool)
        in_bounds[ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        hashes = mix64(window_hashes(padded, size)[:-1][in_bounds])
        yield text_indices[in_bounds], (hashes >> np.uint64(64 - _GRAM_BITS)).view(
            np.int64
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = (
                batch["text"]
                .filter(pc.equal(batch["language"], language))
                .fill_null("")
            )
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
                for text_indices, ngrams in _hash_ngrams(texts[chunk]):
                    unique_pairs, _ = np.unique(
                        text_indices << _GRAM_BITS | ngrams, return_counts=True
                    )
                    unique_ngrams, counts = np.unique(
                        unique_pairs & (2**_GRAM_BITS - 1), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "texts": counts,
                        }
                    )
