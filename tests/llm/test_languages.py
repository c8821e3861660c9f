"""Test language identification against exact n-gram sets and by held-out accuracy, using synthetic languages."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import make_edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, make_df, read_table_rows, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.languages import (
    LanguageIdentifier,
    identify_languages,
    keep_languages,
    train_language_identifier,
)

# Ten languages with overlapping alphabets, enough to require a multi-byte language bitmask.
ALPHABETS = {f"l{i}": "abcdefghijklmnopqrstuvwxyz"[2 * i :][:5] for i in range(10)}
TRAINING = [
    (lang, generate_text(seed, 40, alphabet))
    for lang, alphabet in ALPHABETS.items()
    for seed in range(5)
]


def extract_ngrams(text):
    padded = " ".join(["", *re.findall("[a-z]+", text.lower()), ""])
    return [
        padded[i : i + size] for size in (3, 5) for i in range(len(padded) - size + 1)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    ignored_rows = [(None, "zzz zzz"), ("und", "zzz zzz"), ("l1", None), ("l1", "")]
    return train_language_identifier(
        make_df(spark, "lang string, text string", TRAINING + ignored_rows)
    )


def test_scores_match_exact_ngram_coverage(identifier):
    ngram_sets = [
        {
            ngram
            for label, text in TRAINING
            if label == lang
            for ngram in extract_ngrams(text)
        }
        for lang in identifier.languages
    ]
    texts = [
        generate_text(99, 60, alphabet).title() + " 12, 3!"
        for alphabet in ALPHABETS.values()
    ]
    predictions, scores = identifier.predict(pa.array(texts))
    assert [identifier.languages[pred] for pred in predictions] == list(ALPHABETS)
    expected = [
        np.mean([ngram in ngram_sets[pred] for ngram in extract_ngrams(text)])
        for pred, text in zip(predictions, texts)
    ]
    assert scores == pytest.approx(expected, abs=1e-4)


def test_saturated_bloom_filter_false_positives_do_not_change_prediction(identifier):
    noise = np.random.default_rng(0).random(identifier.masks.shape) < 0.9
    saturated_model = LanguageIdentifier(identifier.languages, identifier.masks | noise)
    text = pa.array(
        [
            generate_text(7, 300, ALPHABETS["l5"])
            + " "
            + generate_text(8, 300, "αβγδεζηθ")
        ]
    )
    (pred,), (score,) = saturated_model.predict(text)
    assert (
        saturated_model.false_positive_rates[0] > 0.8 > score
        and saturated_model.languages[pred] == "l5"
    )


def test_only_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, identifier
):
    rows = make_edge_case_rows()
    actual = collect_tuples(identify_languages(documents(spark, rows), identifier))
    assert [lang == "und" for _, lang, _ in actual] == [
        not any(map(str.isalpha, text or "")) for _, text in rows
    ]
    assert [score for _, _, score in actual] == [
        identifier.predict(pa.array([text or ""]))[1][0] for _, text in rows
    ]
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "zzz")]), identifier)
    ) == [(1, "l1", 0.0)]


def test_filter_keeps_requested_languages_and_preserves_columns(spark, identifier):
    df = documents(
        spark, [(1, TRAINING[0][1]), (2, TRAINING[-1][1]), (3, "zzz"), (4, None)]
    )
    assert_same_rows(keep_languages(df, identifier), df.collect()[:2])
    assert_same_rows(keep_languages(df, identifier, wanted=["l9"]), df.collect()[1:2])


def test_empty_training_set_predicts_undetermined(spark):
    untrained = train_language_identifier(
        make_df(spark, "lang string, text string", [])
    )
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "words")]), untrained)
    ) == [(1, "und", 0.0)]
    assert identify_languages(documents(spark, []), untrained).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")

    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    actual = queries.document_languages(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and row.lang_pred != "xx"
        for row in actual
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.98
    )
