"""Test BPE encoding and decoding against ``tokenizers`` and a brute-force merge reference."""

from __future__ import annotations

import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ipanchor.llm import bpe
from ipanchor.llm.queries import word_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_near_duplicate_rows,
    make_documents_df,
    make_edge_case_rows,
)

EDGE_CASE_TEXTS = [
    "It's WE'LL they'Re 'tis ''s 12,345.6",
    "ΟΔΟΣ İstanbul ǅ ẞ J̌ é ́ Å 가",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "a\x1cb\x85c d᠎e​f　g﻿h",
    "漢字 ٣½Ⅷ 👩‍👩‍👧",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_vocabulary())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(word_vocabulary())


def round_trip(tokenizer: Tokenizer, text: str) -> tuple[int, bytes, str]:
    token_ids = tokenizer.encode(text, add_special_tokens=False).ids
    packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
    return (
        len(token_ids),
        packed_ids,
        tokenizer.decode(token_ids, skip_special_tokens=False),
    )


@given(st.lists(st.integers(0, 2), max_size=30), st.randoms(use_true_random=True))
@settings(deadline=None, database=None)
def test_merges_lowest_rank_first_then_leftmost(symbols, rng):
    pairs = [(rng.randrange(3 + n), rng.randrange(3 + n)) for n in range(12)]
    ranks = rng.sample(range(12), 12)
    merges = {pair: (ranks[n], 3 + n) for n, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[p], i) for i, p in enumerate(zip(expected, expected[1:])) if p in merges
    ]:
        (_, merged_id), i = min(candidates)
        expected[i : i + 2] = [merged_id]
    assert bpe.MergeTable(merges).apply(symbols) == expected


@given(st.text(max_size=40) | st.text(st.characters(max_codepoint=255), max_size=40))
@settings(deadline=None, database=None, max_examples=500)
def test_matches_reference_on_arbitrary_text(library, vocabulary, text):
    _, packed_ids, decoded = round_trip(library, text)
    assert vocabulary.encode(text.encode()) == packed_ids
    assert vocabulary.decode(pa.array([packed_ids])).to_pylist() == [decoded]


@given(
    st.lists(st.sampled_from([*"aJsT'.,!?;: 1é\u030c\u0341", "<|endoftext|>"])).map(
        "".join
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_matches_reference_on_uppercase_accents_and_punctuation(
    library, vocabulary, text
):
    assert vocabulary.encode(text.encode()) == round_trip(library, text)[1]


def test_matches_reference_on_all_latin_1_characters(library, vocabulary):
    text = " ".join(f"a{c}b 1{c}{c}! '{c}" for c in map(chr, range(256)))
    assert vocabulary.encode(text.encode()) == round_trip(library, text)[1]


def test_document_round_trip_matches_reference(spark, library):
    rows = (
        make_near_duplicate_rows(1, count=20)
        + make_edge_case_rows()
        + list(enumerate(EDGE_CASE_TEXTS))
    )
    docs_df = make_documents_df(spark, rows, clashing=True)
    expected = [(doc_id, *round_trip(library, text or "")) for doc_id, text in rows]
    one_pass_df = bpe.encode(docs_df, word_vocabulary(), round_trip=True)
    two_pass_df = bpe.decode(bpe.encode(docs_df, word_vocabulary()), word_vocabulary())
    for actual_df in (one_pass_df, two_pass_df):
        assert_same_rows(
            actual_df.select("doc_id", "n_tokens", "token_ids", "decoded"), expected
        )


def test_decode_skips_unknown_and_null_ids(library, vocabulary):
    packed_ids = pa.array([None, struct.pack("<3I", 320, 2**31, 321)], pa.binary())
    assert vocabulary.decode(packed_ids).to_pylist() == [
        "",
        library.decode([320, 2**31, 321]),
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word-level"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encode_handles_empty_input(spark):
    assert bpe.encode(make_documents_df(spark, []), word_vocabulary()).collect() == []
