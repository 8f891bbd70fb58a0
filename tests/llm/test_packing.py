"""Tests that sequence packing preserves tokens, fills sequences and finds optimal subset sums."""

from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phrasemill.llm.bin_slack import solve_bounded_subset_sum
from phrasemill.llm.document_tokenizer import DocumentTokenizer, WordEndTokenizer
from phrasemill.llm.packing import assemble_sequences, pack_documents
from phrasemill.llm.queries import PACKING_TOKENIZER_FILE
from phrasemill.llm.token_ids import ID_TYPE, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def tokenizer():
    return WordEndTokenizer.from_file(vocabulary_path(PACKING_TOKENIZER_FILE), 2)


def concat_token_ids_by_key(chunks, key_col, offset_col):
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        groups[chunk[key_col]].append(chunk)
    for group in groups.values():
        assert [chunk[offset_col] for chunk in group] == [
            0,
            *accumulate(c.length for c in group[:-1]),
        ]
    return {
        key: b"".join(chunk.token_ids for chunk in group)
        for key, group in groups.items()
    }


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=5),
    st.integers(0, 90),
)
def test_bounded_subset_sum_minimises_slack(length_counts, capacity):
    selected = solve_bounded_subset_sum(length_counts.items(), capacity)
    subset_sums = (
        np.dot(list(length_counts), counts)
        for counts in product(*(range(n + 1) for n in length_counts.values()))
    )
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )
    assert all(count <= length_counts[length] for length, count in selected.items())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aBé's.,1 \ń") | st.text(), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, library, texts):
    actual = [ids.tolist() for ids in tokenizer.encode(pa.array(texts))]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]


@pytest.mark.parametrize("kind", [DocumentTokenizer, WordEndTokenizer])
def test_packs_each_token_into_exactly_one_full_sequence(spark, library, kind):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 7 * n % 90) for n in range(200)),
        generate_text(0, 60_000),
    ]
    tokenizer = kind.from_file(vocabulary_path(PACKING_TOKENIZER_FILE), 2)
    packed_df = pack_documents(
        documents(spark, enumerate(texts)),
        tokenizer,
        256,
        max_slack=2,
        pool_sequences=8,
    )
    chunks = packed_df.collect()
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids + [2] for text in texts
    ]
    expected_bytes = [np.array(ids, ID_TYPE).tobytes() for ids in expected_ids]
    assert concat_token_ids_by_key(chunks, "doc_id", "start") == dict(
        enumerate(expected_bytes)
    )
    assert all(
        chunk.doc_tokens == len(expected_ids[chunk.doc_id]) and chunk.length
        for chunk in chunks
    )

    sequences = concat_token_ids_by_key(chunks, "sequence_id", "offset")
    lengths = [len(sequence) // 4 for sequence in sequences.values()]
    assert all(n <= 256 and (n >= 254 or n.bit_count() == 1) for n in lengths)
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    } == sequences
    split_short_doc_ids = {
        chunk.doc_id for chunk in chunks if chunk.length < chunk.doc_tokens <= 256
    }
    assert len(split_short_doc_ids) < len(texts) / 5


def test_splits_equal_length_documents_to_fill_sequences(spark, tokenizer):
    rows = [(1, "a " * 32)] * 40 + [(None, "a " * 32)] * 24
    chunks = pack_documents(
        documents(spark, rows).coalesce(1), tokenizer, 64, max_slack=0
    ).collect()
    assert [
        len(ids)
        for ids in concat_token_ids_by_key(chunks, "sequence_id", "offset").values()
    ] == [4 * 64] * 33


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).count() == 0
