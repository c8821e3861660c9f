"""Test fingerprints against a reference implementation and similarity estimates against exact Jaccard similarity."""

import struct
from statistics import mean

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.texts import make_edge_case_rows, documents, replace_words, generate_text
from tests.support import assert_same_rows, make_df, get_query_plan
from tillhouse.llm.fingerprints import Fingerprinter, fingerprint_documents


def spark_hash(*parts: bytes) -> int:
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def shingles(text):
    words = regex.findall(r"\P{White_Space}+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def compute_expected_fingerprint(text, bins, bits):
    def pack_int32(number):
        return struct.pack("<i", number)

    min_hashes = {}
    for value in sorted(
        spark_hash(*map(str.encode, shingle)) for shingle in shingles(text)
    ):
        min_hashes.setdefault((value + 2**63) * bins >> 64, value)
    packed = 0
    for i in range(bins):
        probes = [
            i,
            *(
                spark_hash(pack_int32(i), pack_int32(attempt)) % bins
                for attempt in range(24)
            ),
        ]
        probes += sorted(
            min_hashes,
            key=lambda bin_id: spark_hash(
                pack_int32(i), struct.pack("<q", bin_id - bins // 2)
            ),
        )
        value = next(min_hashes[probe] for probe in probes if probe in min_hashes)
        packed = (
            packed << bits
            | spark_hash(struct.pack("<q", value), pack_int32(i)) % 2**bits
        )
    return f"{packed:0{bins * bits // 4}x}"


@pytest.mark.parametrize(("bins", "bits"), [(256, 2), (32, 8)])
def test_fingerprints_match_reference_implementation(spark, bins, bits):
    rows = make_edge_case_rows() + [
        (100 + length, generate_text(length, length)) for length in (4, 5, 6, 30, 300)
    ]
    actual_df = fingerprint_documents(documents(spark, rows), Fingerprinter(bins, bits))
    assert_same_rows(
        actual_df,
        [
            (doc_id, compute_expected_fingerprint(text, bins, bits))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("words", [24, 600])
def test_jaccard_similarity_estimate_is_unbiased(spark, words):
    texts = [generate_text(seed, words) for seed in range(60)]
    pairs = [
        (text, replace_words(text, range(0, words, 8 + seed), "new"))
        for seed, text in enumerate(texts)
    ]
    fingerprinter = Fingerprinter()
    df = make_df(spark, "a string, b string", pairs).select(
        *(fingerprinter.fingerprint(F.col(c)).alias(c) for c in "ab")
    )
    estimates = [
        estimate
        for (estimate,) in df.select(
            fingerprinter.likeness(F.col("a"), F.col("b"))
        ).collect()
    ]

    exact = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = [estimate - expected for estimate, expected in zip(estimates, exact)]
    assert abs(mean(errors)) < 0.02 and max(map(abs, errors)) < 0.16


def test_similarity_is_one_for_equal_fingerprints_zero_at_chance_and_null_for_null_input(
    spark,
):
    pairs = [
        ("0" * 128, other)
        for other in (
            "0" * 128,
            "0" * 80 + "9" * 48,
            "0" * 32 + "f" * 96,
            "6" * 128,
            None,
        )
    ]
    similarity_df = make_df(spark, "a string, b string", pairs).select(
        Fingerprinter().likeness(F.col("a"), F.col("b"))
    )
    assert [value for (value,) in similarity_df.collect()] == [1.0, 0.5, 0.0, 0.0, None]


def test_fingerprinting_avoids_python_udfs_and_shuffles(spark, sample):
    plan = get_query_plan(
        fingerprint_documents(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_rejects_unsupported_bin_and_bit_counts():
    for bins, bits in ((100, 2), (16, 2), (64, 3)):
        with pytest.raises(ValueError):
            Fingerprinter(bins, bits)
