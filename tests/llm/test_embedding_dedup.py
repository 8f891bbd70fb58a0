"""Tests for embedding deduplication against brute force, and for the quantisation error bound."""

from itertools import combinations

import numpy as np
import pytest

from phrasemill.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from tests.llm.corpus import bag, reference_components, with_clashing_columns


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return with_clashing_columns(df)


def cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_candidates_include_all_similar_pairs_and_exclude_distant_pairs(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_t(3, dimension) + 0.47 * rng.normal(size=(300, dimension))
    mask_chunks = find_candidate_pairs(quantise(vectors), quantise(vectors), 0.93)
    is_candidate = np.vstack([mask for _, mask in mask_chunks])
    assert is_candidate[cosines(vectors) >= 0.93].all()
    assert not is_candidate[cosines(vectors) < 0.8].any()


@pytest.mark.parametrize("block_rows", [8192, 25])
def test_degrees_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6, 16))[np.arange(400) % 6] + 0.3 * rng.normal(
        size=(400, 16)
    )
    vectors[300:] = vectors[rng.integers(5, size=100)]
    labels = (rng.random(400) < 0.2).astype(int).tolist()
    similar = cosines(vectors) >= 0.93
    edges = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if similar[a, b] and labels[a] == labels[b]
    ]
    component_ids = reference_components(range(400), edges)
    degrees = np.bincount(np.ravel(edges))

    df = embeddings(spark, list(zip(range(400), vectors.tolist(), labels)))
    result_df = find_near_duplicate_vectors(df, block_rows=block_rows)
    assert bag(result_df) == bag(
        (n, degrees[n], component_ids[n], component_ids[n] == n) for n in range(400)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    singletons += [(None, [1.0, 0.0], 1), (23, [-1.0, 0.0], 1), (24, [1.0, 0.0], 2)]
    duplicates = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, 0.0], 1),
        (32, [1e-300, 0.0], 1),
    ]
    expected = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 3, 30, n == 30) for n, _, _ in duplicates
    ]
    assert bag(
        find_near_duplicate_vectors(embeddings(spark, singletons + duplicates))
    ) == bag(expected)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.000001], 0)]
    result_df = find_near_duplicate_vectors(embeddings(spark, rows), min_cosine=0.8)
    assert sorted(result_df.select("vec_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0
