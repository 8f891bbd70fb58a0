"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from phrasemill.llm import bpe
from phrasemill.llm.queries import BYTE_PAIR_RANKS_FILE
from phrasemill.llm.token_ids import ID_TYPE, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, bag, documents, generate_text


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec.from_file(vocabulary_path(BYTE_PAIR_RANKS_FILE))


@pytest.fixture(scope="module")
def expected():
    lines = map(
        str.split, Path(vocabulary_path(BYTE_PAIR_RANKS_FILE)).read_text().splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def test_document_encoding_matches_tiktoken_and_round_trips(spark, codec, expected):
    long_pretokens = [
        "a" * 50_000,
        " " * 700 + "x",
        generate_text(1, 80).replace(" ", ""),
        "漢" * 400,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_pretokens, generate_text(2, 200_000)]),
        (3, "one"),
        (None, "x"),
    ]
    actual = bpe.decode(bpe.encode(documents(spark, rows), codec), codec)
    assert bag(actual) == bag(
        (doc_id, expected(text), (text or "").encode()) for doc_id, text in rows
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("ab 'st\n1.") | st.text(st.characters(exclude_categories=["Cn", "Cs"]))
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, expected, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected, texts)
    )


def test_ties_merge_leftmost_and_unreachable_tokens_require_exact_match():
    ranks = {bytes([n]): n for n in range(256)} | {
        b"aab": 256,
        b"aa": 257,
        b"ab": 258,
        b"xyz": 259,
    }
    texts = ["aaa", "aaab", "abaab" * 200, "xyz", "xyzx"]
    actual = bpe.BytePairCodec(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_reference_encoder(ranks), texts))


def test_handles_null_token_ids_and_empty_input(spark, codec):
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id long, token_ids binary")
    assert bpe.decode(null_ids_df, codec).first().decoded == b""
    assert bpe.decode(bpe.encode(documents(spark, []), codec), codec).count() == 0
