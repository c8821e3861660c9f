"""Text normalization for case- and accent-insensitive comparison."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combining diacritical marks. Indic vowel signs fall outside this range and are preserved.
_ACCENT = "[\u0300-\u036f]"

# This range covers the precomposed accented Latin, Greek and Cyrillic letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0x00C0, 0x2000))
    if letter.islower()
    and re.fullmatch(f".{_ACCENT}+", parts := unicodedata.normalize("NFD", letter))
}


def fold(text: Column) -> Column:
    """Lowercase text and strip accents, preserving whitespace and punctuation.

    The result is a plain string that can be hashed, joined and aggregated efficiently,
    whereas a collated column would force sort-based aggregation.
    """
    lowercased = F.lower(F.upper(text))
    unaccented = F.translate(
        lowercased, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.regexp_replace(unaccented, _ACCENT, "")
    )


def normalize_spelling(text: Column, spellings: Sequence[str]) -> Column:
    """Map ``text`` to one of the canonical ASCII ``spellings``, ignoring case and accents; keep it if none matches."""
    spelling_map = F.create_map(
        *(
            F.lit(word)
            for spelling in spellings
            for word in (spelling.lower(), spelling)
        )
    )
    return F.coalesce(F.try_element_at(spelling_map, fold(text)), text)
