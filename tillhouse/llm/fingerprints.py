"""Document fingerprinting with one-permutation MinHash, using only native Spark expressions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). An empty bin takes the value of the first non-empty bin in its own probe
sequence (optimal densification; Shrivastava, 2017). Only a few low-order bits of each bin are stored,
and ``likeness`` corrects for the resulting random collisions (Li and König, 2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bins are packed into words of this many bits, each written as eight hexadecimal digits.
_WORD_BITS = 32
_WORD_DIGITS = 8
_PROBES = 24


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits over shingles of ``shingle_words`` words."""

    bins: int = 256
    bits: int = 2
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins < _WORD_BITS
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits one of 1, 2, 4, 8 and 16."
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a hex string.

        Case and whitespace are normalized. A text shorter than a shingle is treated as a single shingle,
        so null, empty and blank texts all have the same fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(?U)\S+"), 0
        )
        minima = _evaluate_once(
            _evaluate_once(words, self._sorted_hashes), self._bin_minima
        )
        return _evaluate_once(_evaluate_once(minima, self._densified), self._packed)

    def likeness(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def count_mismatched_bins(word_index: Column) -> Column:
            hex_words = (
                F.substring(packed, word_index * _WORD_DIGITS + 1, _WORD_DIGITS)
                for packed in (a, b)
            )
            left, right = (
                F.conv(hex_word, 16, 10).cast("bigint") for hex_word in hex_words
            )
            return _evaluate_once(
                left.bitwiseXOR(right),
                lambda xor: F.bit_count(self._any_bit(xor).bitwiseAND(low_bit_mask)),
            )

        mismatches = F.aggregate(
            self._words(),
            F.lit(0),
            lambda acc, word_index: acc + count_mismatched_bins(word_index),
        )
        similarity = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(a.isNotNull() & b.isNotNull(), F.greatest(similarity, F.lit(0.0)))

    @property
    def _value_bits(self) -> int:
        return 64 - (self.bins - 1).bit_length()

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, self._value_bits)

    def _end_of(self, bin_index: Column) -> Column:
        return F.shiftleft(bin_index.cast("bigint"), self._value_bits).bitwiseOR(
            2**self._value_bits - 1
        )

    def _words(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1))

    def _sorted_hashes(self, words: Column) -> Column:
        """Return the sorted shingle hashes, with each bin's upper bound as a sentinel so that no bin is missing."""
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda i: F.xxhash64(
                *(F.get(words, i + n) for n in range(self.shingle_words))
            ),
        )
        sentinels = F.transform(
            F.sequence(F.lit(-self.bins // 2), F.lit(self.bins // 2 - 1)), self._end_of
        )
        return F.sort_array(F.concat(hashes, sentinels))

    def _bin_minima(self, hashes: Column) -> Column:
        minima = F.filter(
            hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(F.get(hashes, i - 1))
            ),
        )
        return F.transform(
            minima, lambda value: F.when(value != self._end_of(self._bin(value)), value)
        )

    def _densified(self, minima: Column) -> Column:
        def fill_bin(bin_min: Column, bin_index: Column, non_empty: Column) -> Column:
            probes = (
                F.xxhash64(bin_index, F.lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(_PROBES)
            )
            # Further probes would visit the non-empty bins in random order, so fall back to ranking them by hash.
            fallbacks = F.transform(
                non_empty,
                lambda value: F.array(F.xxhash64(bin_index, self._bin(value)), value),
            )
            value = F.coalesce(
                bin_min,
                *(F.get(minima, probe.cast("int")) for probe in probes),
                F.array_min(fallbacks)[1],
            )
            # Rehash with the bin index so that a copied value's random collisions are independent of its source bin.
            return F.xxhash64(value, bin_index).bitwiseAND(2**self.bits - 1)

        non_null_minima = F.filter(minima, lambda value: value.isNotNull())
        return _evaluate_once(
            non_null_minima,
            lambda non_empty: F.transform(
                minima, lambda bin_min, i: fill_bin(bin_min, i, non_empty)
            ),
        )

    def _packed(self, low_bits: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_word(word_index: Column) -> Column:
            values = F.slice(low_bits, word_index * bins_per_word + 1, bins_per_word)
            word = F.aggregate(
                values,
                F.lit(0).cast("bigint"),
                lambda acc, x: F.shiftleft(acc, self.bits) + x,
            )
            return F.lpad(F.hex(word), _WORD_DIGITS, "0")

        return F.lower(F.array_join(F.transform(self._words(), encode_word), ""))

    def _any_bit(self, word: Column) -> Column:
        """Return ``word`` with the lowest bit of each bin set if any bit in that bin is set."""
        result = word
        for shift in range(1, self.bits):
            result = result.bitwiseOR(F.shiftright(word, shift))
        return result


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates, without a shuffle."""
    return docs.select(
        "doc_id", fingerprinter.fingerprint(F.col("text")).alias("fingerprint")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), func)[0]
