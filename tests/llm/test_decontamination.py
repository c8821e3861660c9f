"""Test the q-gram filter and banded alignment against brute-force edit distance."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import make_edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, make_df, get_query_plan, read_table_rows
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark question.
QUESTION = "Which of the seven rivers of Zoë's kingdom runs dry in winter?"


def folded(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(passage, text):
    text_codes = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in passage:
        dp_row = np.minimum(
            dp_row + 1,
            np.concatenate([[dp_row[0] + 1], dp_row[:-1] + (text_codes != ord(char))]),
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return int(dp_row.min())


def compute_best_passage_distances(item, text):
    """Return the edit distance of the best match starting in each 64-character item section, by brute force."""
    min_length, candidates = min(len(item), 64), {}
    item_codes = np.array([*map(ord, item)])
    text_codes = np.array([*map(ord, text + " ")])
    positions = np.arange(len(text_codes) + 1, dtype=np.int16)
    dp_rows = np.zeros((len(item) - min_length + 1, len(positions)), np.int16)
    for length in range(1, min(len(item), 127) + 1):
        dp_rows = dp_rows[: len(item) - length + 1]
        mismatches = text_codes != item_codes[length - 1 :][: len(dp_rows), None]
        dp_rows = np.minimum(
            dp_rows + 1, np.hstack([dp_rows[:, :1] + 1, dp_rows[:, :-1] + mismatches])
        )
        dp_rows = np.minimum.accumulate(dp_rows - positions, axis=1) + positions
        for offset, edits in enumerate(dp_rows.min(axis=1).tolist()):
            if length >= min_length and edits <= length // 10:
                candidates.setdefault(offset // 64, []).append(
                    (10 * edits - length, edits)
                )
    return [min(candidates[section])[1] for section in sorted(candidates)]


def find_passage_matches(items, texts):
    return (
        PassageIndex(pa.array(range(len(items))), pa.array(items), MatchRule())
        .matches(pa.array(texts))
        .to_pylist()
    )


def assert_matches_brute_force(actual, items, texts):
    for matches, text in zip(actual, map(folded, texts), strict=True):
        expected = [
            (item_id, edits)
            for item_id, item in enumerate(items)
            for edits in compute_best_passage_distances(item, text)
        ]
        assert [(match["item_id"], match["edits"]) for match in matches] == expected


def add_typos(text, num_edits, rng):
    chars = list(text)
    edit_templates = rng.choice([["xy"], [""], ["x", "", "xy"]])
    for position in rng.sample(range(len(chars)), num_edits):
        chars[position] = rng.choice(edit_templates).replace("y", chars[position])
    return "".join(chars)


@pytest.mark.parametrize(
    ("letters", "hits_per_run"), [("aeioulnrstdkm", 2**19), ("ab", 300)]
)
def test_finds_exactly_the_passages_within_edit_budget(
    monkeypatch, letters, hits_per_run
):
    monkeypatch.setattr(decontamination, "_HITS_PER_RUN", hits_per_run)
    rng = random.Random(5)
    items = [
        generate_text(seed, 40, letters)[:size].strip()
        for seed, size in enumerate((33, 41, 64, 71, 100, 127))
    ]
    noisy_items = [
        add_typos(item, rng.randrange(len(item) // 10 + 4), rng) for item in items * 25
    ]
    contexts = [
        (
            generate_text(n + 9, n % 3 * 9, letters),
            generate_text(n + 500, n % 2 * 9, letters),
        )
        for n in range(len(noisy_items))
    ]
    texts = [
        prefix + text + suffix for text, (prefix, suffix) in zip(noisy_items, contexts)
    ]

    actual = find_passage_matches(items, texts)
    assert_matches_brute_force(actual, items, texts)
    distances = [
        [
            (item_id, min_edit_distance(item, folded(text)))
            for item_id, item in enumerate(items)
        ]
        for text in texts
    ]
    expected = [
        [
            (item_id, edits)
            for item_id, edits in doc_distances
            if edits <= len(items[item_id]) // 10
        ]
        for doc_distances in distances
    ]
    for matches, full_item_matches in zip(actual, expected):
        assert {item_id for item_id, _ in full_item_matches} <= {
            match["item_id"] for match in matches
        }
    assert 60 < sum(map(bool, expected)) < 140


@pytest.mark.parametrize("size", [64, 100, 200])
def test_matches_cover_verbatim_excerpt_at_any_offset(size):
    item = generate_text(3, 80)
    prefix = generate_text(4, 9, "bcfg")
    suffix = generate_text(5, 9, "bcfg")
    texts = [
        f"{prefix} {item[offset : offset + size]} {suffix}"
        for offset in range(len(item) - size + 1)
    ]
    for matches in find_passage_matches([item], texts):
        covered = {
            offset
            for match in matches
            if match["edits"] == 0
            for offset in range(match["start"], match["end"])
        }
        assert covered >= set(range(len(prefix) + 2, len(prefix) + size))


@pytest.mark.parametrize(
    ("letters", "hits_per_run"), [("aeioulnrstdkm", 2**19), ("ab", 300)]
)
def test_excerpts_with_typos_match_brute_force_at_every_offset(
    monkeypatch, letters, hits_per_run
):
    monkeypatch.setattr(decontamination, "_HITS_PER_RUN", hits_per_run)
    rng = random.Random(6)
    item = generate_text(3, 45, letters)
    texts = [
        add_typos(item[offset : offset + rng.randint(55, 110)], rng.randrange(13), rng)
        for offset in range(len(item) - 54)
    ]
    actual = find_passage_matches([item], texts)
    assert_matches_brute_force(actual, [item], texts)
    assert 20 < sum(map(bool, actual)) < len(texts) - 20


def test_finds_long_excerpt_when_shorter_passages_exceed_edit_budget():
    item = generate_text(3, 80).replace(" ", "")
    texts = [item[37:82] + "x" * edits + item[82 + edits : 137] for edits in (10, 11)]
    assert find_passage_matches([item], texts) == [
        [{"item_id": 0, "start": 0, "end": 100, "edits": 10}],
        [],
    ]


def test_drops_document_quoting_middle_of_benchmark_item(spark):
    item = generate_text(3, 80)[:128]
    docs_df = documents(spark, [(1, item[20:110]), (2, generate_text(4, 80))])
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, item)])
        ).collect()
    ] == [2]


def test_match_ignores_case_and_punctuation_and_reports_original_offsets(spark):
    variant = "WHICH of the  seven rivers -- of Zoë’s kingdom runs dray in winter"
    docs_df = documents(
        spark,
        [(1, f"😀 ... {variant}!!! And more."), (2, QUESTION[:30]), (3, QUESTION[30:])],
    )
    actual = dict(
        find_contamination(docs_df, make_df(spark, BENCHMARK_SCHEMA, [(9, QUESTION)]))
        .drop("contaminated")
        .collect()
    )
    assert actual == {1: [(9, 6, 6 + len(variant), 1)], 2: [], 3: []}


def test_edge_case_results_are_independent_of_block_size(spark):
    long_item = generate_text(7, 400)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, long_item),
        (2, None),
        (3, ""),
        (4, "a row"),
        (5, "?" * 99),
    ]
    contaminated_rows = [
        (50, generate_text(1, 90_000) + " " + QUESTION),
        (51, long_item[900:1100]),
        (None, QUESTION),
    ]
    docs_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)

    expected = [(doc_id, False) for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, True) for doc_id, _ in contaminated_rows
    ]
    for rule in (MatchRule(), MatchRule(block_chars=200)):
        assert_same_rows(
            find_contamination(docs_df, benchmark_df, rule).drop("matches"), expected
        )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), make_edge_case_rows())


def test_empty_inputs_report_no_contamination(spark):
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
    assert find_contamination(
        documents(spark, [(1, QUESTION)]), make_df(spark, BENCHMARK_SCHEMA, [])
    ).first() == (1, False, [])


def test_rejects_rule_that_makes_qgram_filter_miss_matches():
    with pytest.raises(ValueError, match="must keep a q-gram"):
        MatchRule(edit_percent=20)


def test_flags_contaminated_sample_documents_without_shuffle(spark, sample):
    result_df = queries.benchmark_contamination(spark, sample)
    assert "Exchange" not in get_query_plan(result_df)
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}
    items = [folded(row["text"]) for row in read_table_rows(sample, "benchmark")]
    texts = {
        row["doc_id"]: folded(row["text"])
        for row in read_table_rows(sample, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    for doc_id in flagged_ids - exact_match_ids:
        assert any(
            item[offset : offset + 30] in texts[doc_id]
            for item in items
            for offset in range(len(item) - 30)
        )
