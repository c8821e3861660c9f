"""Predefined corpus queries. Each takes a SparkSession and a location containing these Parquet tables:

- ``documents``: ``doc_id``, ``text`` and, where known, ``lang``;
- ``labels``: ``doc_id`` with binary ``quality`` and ``toxic`` labels, for a subset of the documents;
- ``benchmark``: ``item_id`` and ``text`` of the test items that must be excluded from training data.

Models are trained on a subset of the rows. ``held_out`` flags the rows reserved for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    decontamination,
    languages,
    near_duplicates,
    quality,
    token_shards,
    toxicity,
)
from tillhouse.llm.pieces import get_tokenizer_path
from tillhouse.sources.tables import scan_table
from tillhouse.workspace import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# (number of folds, held-out fold). Documents are assigned to folds by the CRC32 of doc_id.
_LANGUAGE_FOLD = _TOXICITY_FOLD = (5, 0)
_QUALITY_FOLD = (4, 2)


def stored_token_ids(spark: SparkSession, location: str) -> DataFrame:
    """Write token shards and read them back, returning each document's start offset, token count and checksum."""
    folder = scratch_folder(spark, "tokens")
    docs = scan_table(spark, location, "documents")
    token_shards.write_token_shards(
        docs, folder, get_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    tokens_df = token_shards.read_token_shards(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = bpe.BpeCodec(get_tokenizer_path(WORD_TOKENIZER))
    encoded_df = bpe.encode_documents(
        scan_table(spark, location, "documents"), codec, with_decoded=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity ``score``, with ``predicted`` set to 1 if it is at least 0.5."""
    docs = scan_table(spark, location, "documents")
    held_out = _is_held_out(*_TOXICITY_FOLD)
    labels = scan_table(spark, location, "labels").filter(~held_out)
    model = toxicity.train_toxicity_model(
        docs, labels, build_language_identifier(spark, location)
    )
    return _with_prediction(
        toxicity.score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality ``score``, with ``predicted`` set to 1 if it is at least 0.7."""
    scores_df = quality.score_quality(
        scan_table(spark, location, "documents"), build_quality_model(spark, location)
    )
    return _with_prediction(scores_df, _is_held_out(*_QUALITY_FOLD), QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's predicted language (``lang_pred``) and its ``score``."""
    predictions_df = languages.identify_languages(
        scan_table(spark, location, "documents"),
        build_language_identifier(spark, location),
    )
    return predictions_df.select(
        "doc_id", _is_held_out(*_LANGUAGE_FOLD).alias("held_out"), "lang_pred", "score"
    )


def duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document a ``class_id`` shared with its exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        scan_table(spark, location, "documents")
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Check each document for benchmark passages, returning a ``contaminated`` flag and its ``matches``."""
    docs, benchmark = (
        scan_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def build_language_identifier(
    spark: SparkSession, location: str
) -> languages.LanguageIdentifier:
    """Train the language identifier on the documents outside the held-out fold."""
    docs = scan_table(spark, location, "documents")
    return languages.train_language_identifier(
        docs.filter(~_is_held_out(*_LANGUAGE_FOLD))
    )


def build_quality_model(spark: SparkSession, location: str) -> quality.QualityModel:
    """Train the quality model on the labels outside the held-out fold."""
    labels = scan_table(spark, location, "labels").filter(~_is_held_out(*_QUALITY_FOLD))
    return quality.train_quality_model(scan_table(spark, location, "documents"), labels)


def _is_held_out(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _with_prediction(
    scores_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
