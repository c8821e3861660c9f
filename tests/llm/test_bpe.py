"""Test the BPE automaton against a naive sequential merge implementation and the tokenizers library."""

import json
import random
import struct
from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import make_edge_case_rows, documents
from tests.support import assert_same_rows, make_df, read_table_rows
from tillhouse.llm import queries
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.automaton import compile_automaton
from tillhouse.llm.bpe import BpeCodec, decode_documents, encode_documents
from tillhouse.llm.pieces import get_tokenizer_path

FRAGMENTS = st.sampled_from(
    [*"aAst' \n\t.,!1é́Σ ×<|>", "the", "ing", "'ll", "<|endoftext|>", "  "]
)


@cache
def codec_and_library(name):
    return BpeCodec(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def round_trip_with_library(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return len(ids), packed(ids), tokenizer.decode(ids, skip_special_tokens=False)


def apply_merges_naive(word, merges):
    for left, right, merged in merges:
        tokens, word = word, []
        for token in tokens:
            word[-1:] = (
                [merged]
                if word[-1:] == [left] and token == right
                else [*word[-1:], token]
            )
    return word


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            range(len(vocab)), [len(token) ** -2 for token in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = compile_automaton([0, 1], merges)

    words = [list(word) for size in range(10) for word in product((0, 1), repeat=size)]
    tokens, offsets = automaton.tokenize(
        np.array(sum(words, [])), sizes_to_offsets([len(word) for word in words])
    )
    assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == [
        apply_merges_naive(w, merges) for w in words
    ]

    for first, second in product(np.flatnonzero(automaton.length).tolist(), repeat=2):
        is_canonical = apply_merges_naive([*vocab[first], *vocab[second]], merges) == [
            first,
            second,
        ]
        assert automaton.has_arc(automaton.target[first], second) == is_canonical


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.one_of(FRAGMENTS, FRAGMENTS, st.text(max_size=3))).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec, tokenizer = codec_and_library(name)
    token_ids = codec.encode(pa.array(texts))
    actual = zip(token_ids.to_pylist(), codec.decode(token_ids).to_pylist())
    assert list(actual) == [
        round_trip_with_library(tokenizer, text)[1:] for text in texts
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_encode_returns_one_row_per_edge_case_document(spark, name):
    codec, tokenizer = codec_and_library(name)
    expected = [
        (doc_id, *round_trip_with_library(tokenizer, text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        encode_documents(
            documents(spark, make_edge_case_rows()), codec, with_decoded=True
        ),
        expected,
    )
    assert encode_documents(documents(spark, []), codec).columns == [
        "doc_id",
        "n_tokens",
        "token_ids",
    ]
    assert encode_documents(documents(spark, []), codec).isEmpty()


def test_decode_matches_reference_for_nulls_unknown_ids_and_partial_utf8(spark):
    codec, tokenizer = codec_and_library(queries.BYTE_TOKENIZER)
    id_lists = [[], [464, 2**31, 50256], [127], [127, 102, 127]]
    encoded_df = make_df(
        spark,
        "doc_id bigint, token_ids binary",
        [*enumerate(map(packed, id_lists)), (9, None)],
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_same_rows(
        decode_documents(encoded_df, codec), [*enumerate(expected), (9, "")]
    )


def test_rejects_unsupported_merges_and_dropout(tmp_path):
    with pytest.raises(ValueError, match="just one merge"):
        compile_automaton([0, 1], [(2, 1, 3), (0, 1, 2)])
    config = json.loads(
        Path(get_tokenizer_path(queries.BYTE_TOKENIZER)).read_text("utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(str(tmp_path / "tokenizer.json"))


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample):
    _, tokenizer = codec_and_library(queries.WORD_TOKENIZER)
    encoded = [
        (row["doc_id"], *round_trip_with_library(tokenizer, row["text"]))
        for row in read_table_rows(sample, "documents")
    ]
    expected = [
        (*rest, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for *rest, ids, text in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample), expected)
