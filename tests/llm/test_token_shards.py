"""Test frame-of-reference encoding with exact round trips, and token shards against the tokenizers library."""

import json
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import make_edge_case_rows, documents
from tests.support import assert_same_rows, read_file_contents, read_table_rows
from tillhouse.llm import pfor, queries
from tillhouse.llm.pieces import get_tokenizer_path
from tillhouse.llm.token_shards import read_token_shards, write_token_shards

NUMBERS = st.one_of(
    st.integers(0, 3),
    st.integers(1000, 1100),
    st.integers(0, 2**32 - 1),
    st.just(2**32 - 1),
)


def compute_expected_encodings(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    encodings = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encodings), initial=0)
    return [
        (row[0], offset, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for row, offset, ids in zip(rows, offsets, encodings)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(NUMBERS, st.integers(1, 60))),
    st.integers(1, 100),
    st.integers(0, 600),
    st.integers(0, 600),
)
def test_pfor_round_trips_arbitrary_values_and_ranges(runs, percentile, start, stop):
    values = [value for value, run_length in runs for _ in range(run_length)]
    stream = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(stream).tolist() == values
    assert pfor.decode(stream, start, stop).tolist() == values[start:stop]


def test_block_is_packed_relative_to_minimum_with_outliers_as_exceptions():
    values = np.array([5000, 5001, 5002, 5003] * 32, np.uint32)
    values[8] += 4 * 0x0102
    header = struct.pack("<IBBB", 5000, 2, 1, 2)
    packed = bytes([0b11100100] * 32)
    exceptions = bytes([8, 2, 1])
    assert (
        pfor.encode(values)
        == struct.pack("<QQ", 128, 16) + header + packed + exceptions
    )


def test_range_decode_reads_only_overlapping_blocks():
    values = np.random.default_rng(0).zipf(1.3, 1280).astype(np.uint32)
    stream = bytearray(pfor.encode(values))
    offsets = struct.unpack_from("<10Q", stream, 8)
    stream[offsets[0] : offsets[7]] = b"\xff" * (offsets[7] - offsets[0])
    assert pfor.decode(bytes(stream), 900, 1100).tolist() == values[900:1100].tolist()


def test_shards_round_trip_edge_case_token_ids_in_order(spark, tmp_path):
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    rows = make_edge_case_rows()
    for subdir in ("first", "again"):
        write_token_shards(
            documents(spark, rows),
            str(tmp_path / subdir),
            tokenizer_path,
            end_id=2**32 - 1,
            shard_ids=40,
        )
    assert_same_rows(
        read_token_shards(spark, str(tmp_path / "first")),
        compute_expected_encodings(rows, tokenizer_path, 2**32 - 1),
    )

    first, second = (
        {p.name: p.read_bytes() for p in (tmp_path / name).glob("*.pfor")}
        for name in ("first", "again")
    )
    assert first == second and len(first) > 4


def test_context_dependent_tokenizer_receives_unsplit_texts(spark, tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(queries.BYTE_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tokenizer_path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    rows = make_edge_case_rows()[:12]
    write_token_shards(
        documents(spark, rows), str(tmp_path / "shards"), str(tokenizer_path), end_id=0
    )
    assert_same_rows(
        read_token_shards(spark, str(tmp_path / "shards")),
        compute_expected_encodings(rows, str(tokenizer_path), 0),
    )


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    write_token_shards(documents(spark, []), str(tmp_path), tokenizer_path, end_id=0)
    assert read_token_shards(spark, str(tmp_path)).isEmpty()

    before = read_file_contents(tmp_path)
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, [(1, "text")]), str(tmp_path), tokenizer_path, end_id=0
        )
    assert read_file_contents(tmp_path) == before


def test_sample_corpus_token_ids_match_tokenizers_library(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ]
    expected = compute_expected_encodings(
        rows, get_tokenizer_path(queries.BYTE_TOKENIZER), 0
    )
    assert_same_rows(
        queries.stored_token_ids(spark, sample),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
