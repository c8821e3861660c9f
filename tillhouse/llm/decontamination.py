"""Detect benchmark contamination in documents using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

A passage of ``m`` characters that occurs with at most ``k`` edits keeps at least ``m - q + 1 - k * q``
of its q-grams, all on ``k + 1`` neighbouring diagonals. Benchmark items are indexed in full, shared q-grams
are counted in overlapping diagonal bands, and every candidate passage that meets this threshold is verified
by banded alignment. The filter has no false negatives, regardless of a passage's offset in its item.

Texts are normalized to lower-case alphanumeric words, so differences in case, punctuation and spacing do not
count as edits. The benchmark is sent to tasks in blocks of bounded size, and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    fold,
    ranges,
    offsets_to_row_indices,
    slice_by_size,
    to_lists,
    window_hashes,
)
from tillhouse.llm.tasks import make_text_udf
from tillhouse.workspace import materialize

_MATCHES = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
_CHUNK_BYTES = 2**19
_HITS_PER_RUN = 2**19
_BANDS_PER_RUN = 2**11
_ROWS_PER_PRUNING = 12
_LOW_HALF = 2**32 - 1


@dataclass(frozen=True)
class MatchRule:
    """Matching thresholds for contamination detection.

    A passage is any substring of a benchmark item with a length in ``[passage_chars, 2 * passage_chars)``.
    A document is contaminated if it contains a passage with at most ``edit_percent`` edits per 100 characters.
    Any longer match within that edit rate also contains such a passage. An item shorter than ``passage_chars``
    is treated as a single passage. Items that are null, empty or shorter than ``min_chars`` are insufficient
    evidence of contamination and are never matched.
    """

    passage_chars: int = 64
    min_chars: int = 32
    edit_percent: int = 10
    gram_chars: int = 7
    # Maximum number of benchmark characters indexed at once. Each additional block rescans the documents.
    block_chars: int = 2**21

    def __post_init__(self):
        lengths = np.arange(self.min_chars, 2 * self.passage_chars)
        if (
            not 0 < self.min_chars <= self.passage_chars
            or self.shared_grams(lengths).min() < 1
        ):
            raise ValueError(
                "Every passage must keep a q-gram: use shorter q-grams, fewer edits or longer passages."
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum number of edits allowed for a passage of the given length."""
        return length * self.edit_percent // 100

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a passage of the given length must share with a match."""
        return length - self.gram_chars + 1 - self.edits(length) * self.gram_chars


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Check each document for contamination against a benchmark with ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``contaminated`` and ``matches`` for every input row. Each benchmark item is divided into
    segments of ``passage_chars`` characters, and ``matches`` holds the best match starting in each segment: its
    ``item_id``, its ``start`` and ``end`` in code points of the original document text, and its ``edits``.
    Matches are ranked by largest remaining edit budget, then fewest edits, then earliest position. A long quote
    therefore produces several overlapping matches.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Duplicate documents are
    reported separately; benchmark items are deduplicated.
    """

    def append_matches(rows: DataFrame, matches: Column) -> DataFrame:
        return rows.withColumn("matches", F.concat("matches", matches))

    initial_df = docs_df.select(
        "doc_id", "text", F.array().cast(_MATCHES).alias("matches")
    )
    matches_df = _apply_matches_by_block(
        initial_df, benchmark_df, rule, append_matches
    ).withColumn("matches", F.sort_array("matches"))
    return matches_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    return _apply_matches_by_block(
        docs_df,
        benchmark_df,
        rule,
        lambda rows, matches: rows.filter(F.size(matches) == 0),
    )


class PassageIndex:
    """Inverted index from q-gram hashes to their positions in a block of benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rule: MatchRule):
        self._item_ids, self._rule = item_ids, rule
        self._points, bounds, _ = fold(texts, str.isalnum)
        self._starts = bounds[:-1]
        self._sizes = np.diff(bounds) - 1
        self._shortest = self._sizes.clip(rule.min_chars, rule.passage_chars)
        self._longest = 2 * rule.passage_chars - 1
        is_indexable = self._sizes >= rule.min_chars
        self._lengths = np.arange(
            self._shortest[is_indexable].min(initial=rule.passage_chars),
            self._longest + 1,
        )
        self._least_grams = rule.shared_grams(self._lengths).min()
        # Diagonals are grouped into fixed-width lanes. A band spans two lanes and one starts at every lane,
        # so the diagonals of any match fit within a single band.
        self._lane = max(rule.edits(self._longest), 1)
        self._reach = 2 * rule.passage_chars + 2 * self._lane
        # Offset that keeps diagonal indices non-negative.
        self._shift = self._sizes.max(initial=0)

        gram_counts = np.where(is_indexable, self._sizes - rule.gram_chars + 1, 0)
        self._slot_bits = min(int(gram_counts.sum()).bit_length() + 4, 23)
        slots = self._slots(self._points)[ranges(self._starts, gram_counts)]
        sort_order = np.argsort(slots)
        self._slot_bounds = sizes_to_offsets(
            np.bincount(slots, minlength=2**self._slot_bits)
        ).astype(np.int32)
        self._gram_items = offsets_to_row_indices(sizes_to_offsets(gram_counts))[
            sort_order
        ].astype(np.int32)
        self._gram_offsets = ranges(0, gram_counts)[sort_order].astype(np.int32)

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the matches for each text, in the format described in ``find_contamination``."""
        normalized, bounds, source_positions = fold(texts, str.isalnum)
        # Pad each text with zeros, which never match, so that no alignment can span two texts.
        starts = bounds[:-1] + self._reach * np.arange(1, len(texts) + 1)
        positions = ranges(starts, np.diff(bounds))
        code_points = np.zeros(
            len(normalized) + self._reach * (len(texts) + 1), np.uint32
        )
        code_points[positions] = normalized

        alignments = [np.zeros((6, 0), np.int64)]
        for hits in self._crowded_hits(positions, self._slots(code_points)[positions]):
            candidates = self._promising_passages(*hits)
            for pos in range(0, candidates.shape[1], _BANDS_PER_RUN):
                alignments.append(
                    self._best(
                        self._align(
                            code_points, *candidates[:, pos : pos + _BANDS_PER_RUN]
                        ),
                        starts,
                    )[1]
                )
        text_idx, (item, _, _, edits, start, end) = self._best(
            np.hstack(alignments), starts
        )

        source_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        first_pos, last_pos = (
            source_positions[
                (pos - starts[text_idx] + bounds[text_idx]).clip(
                    bounds[text_idx], bounds[text_idx + 1] - 2
                )
            ]
            - source_starts[text_idx]
            for pos in (start, end - 1)
        )
        fields = [self._item_ids.take(item), first_pos, last_pos + 1, edits]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "start", "end", "edits"]
        )
        return to_lists(matches, np.searchsorted(text_idx, np.arange(len(texts) + 1)))

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        return (
            window_hashes(code_points, self._rule.gram_chars)
            >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)

    def _crowded_hits(
        self, positions: np.ndarray, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield packed (item, lane) keys and item offsets for hits in bands that meet the minimum q-gram count.

        Batches overlap so that all hits of a match appear in one batch. Hash collisions only add false positives.
        """
        slot_starts = self._slot_bounds[slots]
        hit_counts = self._slot_bounds[slots + 1] - slot_starts
        hit_idx = np.flatnonzero(hit_counts)
        positions = positions[hit_idx]
        slot_starts = slot_starts[hit_idx]
        hit_counts = hit_counts[hit_idx]
        min_hits = self._least_grams
        for batch in slice_by_size(hit_counts, _HITS_PER_RUN):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self._reach),
            )
            gram_idx = ranges(slot_starts[batch], hit_counts[batch])
            items = self._gram_items[gram_idx].astype(np.int64)
            offsets = self._gram_offsets[gram_idx]
            lane_keys = (
                items << 32
                | (
                    np.repeat(positions[batch] + self._shift, hit_counts[batch])
                    - offsets
                )
                // self._lane
            )
            sorted_keys = np.sort(lane_keys)
            # In sorted order, a band has n hits if the n-th, counting from its first, is at most one lane further.
            band_start_idx = np.flatnonzero(
                sorted_keys[min_hits - 1 :]
                - sorted_keys[: max(len(sorted_keys) - min_hits + 1, 0)]
                <= 1
            )
            if len(band_keys := np.unique(sorted_keys[band_start_idx])):
                selected_idx = np.flatnonzero(
                    np.isin(items, band_keys >> 32, kind="table")
                )
                selected_idx = selected_idx[
                    np.isin(lane_keys[selected_idx], [band_keys, band_keys + 1])
                ]
                yield lane_keys[selected_idx], offsets[selected_idx]

    def _promising_passages(
        self, lane_keys: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Find the candidate passages in each band that meet the q-gram threshold.

        Returns each candidate's item index, item offset, band start position in the text and maximum qualifying length.
        """
        band_keys, band = np.unique(
            np.concatenate([lane_keys - 1, lane_keys]), return_inverse=True
        )
        # Deduplicate so that an item's q-gram counts once per band, even if it occurs on several diagonals.
        hits = np.unique(band << 32 | np.tile(offsets, 2))
        # A passage must start after the hit preceding its first hit, and late enough to cover its last required hit.
        last_hits = hits[self._least_grams - 1 :]
        first_hits = hits[: len(last_hits)]
        prev_hits = np.concatenate([[-1], hits])[: len(last_hits)]
        min_starts = np.maximum.reduce(
            [
                prev_hits + 1,
                first_hits & ~_LOW_HALF,
                last_hits + self._rule.gram_chars - self._longest,
            ]
        )
        start_counts = (first_hits + 1 - min_starts).clip(min=0)
        starts = ranges(min_starts, start_counts)
        first_hit_idx = offsets_to_row_indices(sizes_to_offsets(start_counts))
        band = band_keys[starts >> 32]
        offset = starts & _LOW_HALF
        item = band >> 32
        place = (band & _LOW_HALF) * self._lane - self._shift + offset

        max_lengths = np.zeros_like(starts)
        remaining_chars = self._sizes[item] - offset
        hits = np.append(hits, np.iinfo(np.int64).max)
        for length, min_hits in zip(
            self._lengths, self._rule.shared_grams(self._lengths)
        ):
            meets_threshold = (
                hits.take(first_hit_idx + min_hits - 1, mode="clip")
                <= starts + length - self._rule.gram_chars
            )
            max_lengths[meets_threshold & (length <= remaining_chars)] = length
        return np.stack([item, offset, place, max_lengths])[
            :, max_lengths >= self._shortest[item]
        ]

    def _align(
        self,
        code_points: np.ndarray,
        item: np.ndarray,
        offset: np.ndarray,
        place: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Verify candidates by banded alignment, keeping the best passage within the edit budget for each, if any.

        Returns each match's item index, item offset, slack (remaining edit budget in hundredths of an edit),
        edit count, start and end.
        """
        band_width = 2 * self._lane
        min_lengths = self._shortest[item]
        starts = self._starts[item] + offset
        diagonals = np.arange(band_width, dtype=np.int32)[:, None]
        # Each cell encodes edits * band_width + starting diagonal, so taking a minimum also propagates the start.
        cells = np.repeat(diagonals, len(item), axis=1)
        windows = code_points[place + np.arange(self._reach)[:, None]]
        best = np.full((4, len(item)), -1)
        active = np.arange(len(item))
        for row in range(max_lengths.max()):
            mismatches = windows[row : row + band_width] != self._points.take(
                starts[active] + row, mode="clip"
            )
            next_cells = cells + mismatches * np.int32(band_width)
            np.minimum(next_cells[:-1], cells[1:] + band_width, out=next_cells[:-1])
            # Handle consecutive insertions with a prefix scan that doubles the step size on each pass.
            for step in (2**power for power in range(self._lane.bit_length())):
                np.minimum(
                    next_cells[step:],
                    next_cells[:-step] + step * band_width,
                    out=next_cells[step:],
                )
            cells, length = next_cells, row + 1
            if length >= self._lengths[0]:
                edits, start_diag = np.divmod(cells.min(axis=0), band_width)
                slack = self._rule.edit_percent * length - 100 * edits
                is_better = (
                    (slack > best[0, active])
                    & (min_lengths[active] <= length)
                    & (length <= max_lengths[active])
                )
                update_idx = active[is_better]
                end_diag = cells[:, is_better].argmin(axis=0)
                best[:, update_idx] = (
                    slack[is_better],
                    edits[is_better],
                    place[update_idx] + start_diag[is_better],
                    place[update_idx] + end_diag + length,
                )
            if length % _ROWS_PER_PRUNING == 0:
                is_viable = (length < max_lengths[active]) & (
                    cells.min(axis=0) // band_width
                    <= self._rule.edits(max_lengths[active])
                )
                active = active[is_viable]
                cells = cells.compress(is_viable, axis=1)
                windows = windows.compress(is_viable, axis=1)
                if not len(active):
                    break
        return np.vstack([item, offset, best])[:, best[0] >= 0]

    def _best(
        self, alignments: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the best ``_align`` result per text and item segment, returning text indices and alignments."""
        item, offset, slack, edits, start, end = alignments
        text_idx = np.searchsorted(text_starts, (start + end) // 2, "right") - 1
        segment_keys = (
            text_idx << 32
            | self._starts[item] + offset - offset % self._rule.passage_chars
        )
        sort_order = np.lexsort((end, start, edits, -slack, segment_keys))
        best_idx = sort_order[np.unique(segment_keys[sort_order], return_index=True)[1]]
        return text_idx[best_idx], alignments[:, best_idx]


def _apply_matches_by_block(
    rows: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule,
    apply_matches: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Match ``rows`` against each benchmark block in turn and pass the matches to ``apply_matches``.

    Intermediate results are materialized between blocks so that the previous block's index can be released.
    """
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark_df, rule.block_chars)
    ):
        item_ids, texts = zip(*block)
        index = PassageIndex(pa.array(item_ids, pa.int64()), pa.array(texts), rule)
        matches = make_text_udf(index.matches, _MATCHES, _CHUNK_BYTES)(F.col("text"))
        rows = apply_matches(materialize(rows) if block_idx else rows, matches)
    return rows


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    items_df = (
        benchmark_df.select(F.col("item_id").cast("bigint"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    block, char_count = [], 0
    for item_id, text in items_df.toLocalIterator():
        if block and char_count + len(text) > block_chars:
            yield block
            block, char_count = [], 0
        block.append((item_id, text))
        char_count += len(text)
    if block:
        yield block
