"""Corpus preprocessing pipeline: language and quality filtering, deduplication, decontamination, BPE tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory of the tables described in
``tillhouse.llm.queries``. All stages except the last preserve the input schema, including any extra
columns. Texts are never truncated, and empty input produces empty output.

    python corpus_pipeline.py LOCATION OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import (
    bpe,
    decontamination,
    languages,
    near_duplicates,
    quality,
    queries,
)
from tillhouse.llm.pieces import get_tokenizer_path
from tillhouse.session import build_session
from tillhouse.sources.tables import scan_table
from tillhouse.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, have no letters, or match too few n-grams of any corpus language."""
    return languages.keep_languages(
        docs, queries.build_language_identifier(spark, sf_dir)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty ones."""
    return quality.filter_by_quality(
        docs, queries.build_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id of every group of exact and near copies, and a repeated row once."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty documents are kept."""
    return decontamination.drop_contaminated(
        docs, scan_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded`` text per row. Null text yields no tokens."""
    return bpe.encode_documents(
        docs,
        bpe.BpeCodec(get_tokenizer_path(queries.WORD_TOKENIZER)),
        with_decoded=True,
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = scan_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "location", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the tokenized documents, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.location).write.parquet(arguments.output)
