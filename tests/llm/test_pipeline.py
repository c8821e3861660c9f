"""End-to-end tests that each pipeline stage removes exactly the documents it targets."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.texts import documents, replace_words
from tests.support import read_table_rows
from tillhouse.workspace import materialize


def test_each_stage_drops_only_its_target_documents(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    benchmark_items = [row["text"] for row in read_table_rows(sample, "benchmark")]
    high_quality = [
        texts[row["doc_id"]]
        for row in read_table_rows(sample, "labels")
        if row["quality"] == 1
    ]
    uncontaminated = [
        text
        for text in high_quality
        if len(text) > 2500 and not any(item[20:50] in text for item in benchmark_items)
    ]
    clean_rows = [
        (i, f"{first} {second}")
        for i, (first, second) in enumerate(
            zip(uncontaminated[:20], uncontaminated[20:40])
        )
    ]
    # Synthetic rows, keyed by the stage that should drop them.
    rejects_by_stage = {
        "language_id": [(100, None), (101, "12 34"), (102, "это другой язык " * 30)],
        "quality": [(103, clean_rows[0][1].upper().replace(" ", "!! "))],
        "near_duplicates": [
            (104, clean_rows[1][1]),
            (105, replace_words(clean_rows[2][1], [10, 200], "new")),
        ],
        "decontamination": [
            (106, f"{uncontaminated[40]} {benchmark_items[0]} {uncontaminated[41]}")
        ],
        "bpe": [],
    }
    docs_df = documents(
        spark, [*clean_rows, clean_rows[3], *sum(rejects_by_stage.values(), [])]
    )
    columns = docs_df.columns
    expected_ids = {row.doc_id for row in docs_df.collect()}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, sample))
        expected_ids -= {doc_id for doc_id, _ in rejects_by_stage.pop(name)}
        assert {row.doc_id for row in docs_df.collect()} == expected_ids, name
    assert not rejects_by_stage and docs_df.filter(
        "n_tokens > 0 AND decoded != ''"
    ).count() == len(clean_rows)


def test_empty_tables_produce_empty_result(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "n_tokens",
        "token_ids",
        "decoded",
    ]
