"""Tests for SimHash fingerprints and near-duplicate groups against brute force."""

from itertools import combinations

import pytest
import xxhash

from phrasemill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_text,
    replace_words,
)


def fingerprint(text):
    words = corpus.tokenize(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(2, 256), (2, 8), (5, 32), (0, 256)]
)
def test_groups_match_brute_force(spark, max_distance, block_rows):
    variants = [replace_words(generate_text(n % 3, 400), n, 2 * n) for n in range(150)]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *variants, variants[0], generate_text(9, 70_000)],
            start=-5,
        )
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    assert (
        max_distance == 0
        or sum(fingerprints[a] != fingerprints[b] for a, b in edges) > 20
    )
    component_ids = corpus.reference_components(fingerprints, edges)

    df = documents(spark, [*rows, rows[20], (None, "one")])
    actual = find_near_duplicate_groups(df, 3, max_distance, block_rows).collect()
    expected = [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id, _ in [*rows, rows[20]]
    ]
    assert bag(
        (doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in actual
    ) == bag([*expected, (None, fingerprint("one"), None)])


def test_keeps_one_document_per_group(spark):
    a, b = generate_text(1, 50), generate_text(2, 50)
    rows = [
        (5, a),
        (3, a.upper()),
        (3, a.upper()),
        (4, b),
        (7, None),
        (8, ""),
        (None, a),
        (None, b),
    ]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert bag(deduplicated_df.select("doc_id", "text")) == bag(
        [rows[1], rows[3], rows[4], *rows[6:]]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
