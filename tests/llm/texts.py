"""Synthetic texts and document DataFrames for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t   ",
    "a",
    "12 345, 6!",
    "Twice the same text.",
    "Twice the same text.",
    "it's  they'RE \n\n we'll've ''s x.y,z!? a  b　 c \u0085 d\x1c e  ",
    "one<|endoftext|>two  <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>.",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́ ×. Ⅷ ½ ٣",
    "漢字かな交じり文 한국어 😀👩‍👩‍👧 \x00�\U0010ffff </w> a</w>",
    "a" * 3001 + " " + "ha" * 700 + "!" * 999,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = "score matches row rank group class_id coded found label key language start part shard".split()


def generate_text(seed: int, num_words: int, alphabet: str = "aeioulnrstdkm") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to expose column name collisions."""
    df = make_df(spark, "doc_id bigint, text string", rows)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """The awkward texts, a very long one, a repeated row and a row without an id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(0, 60_000)),
        (2**62, "a row"),
        (2**62, "a row"),
        (None, "no id"),
    ]
