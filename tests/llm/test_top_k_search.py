"""Tests for M-tree top-k search against brute force."""

import numpy as np
import pytest

from phrasemill.llm.metric_tree import MetricTree
from phrasemill.llm.top_k_search import find_top_k_inner_products
from tests.llm.corpus import bag, with_clashing_columns


def table(spark, rows, element_type="long"):
    return with_clashing_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        candidates = ((vec_id, vector) for vec_id, vector in rows if vec_id != query_id)
        costs = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(costs[:k], 1)
        )


@pytest.mark.parametrize(
    ("spread", "sizes"), [(3, (70, 9, 4)), (300, ()), (10**9, (200, 50, 2))]
)
def test_results_match_brute_force(spark, spread, sizes):
    vectors = np.random.default_rng(0).integers(-spread, spread, (450, 4))
    vectors[::3], vectors[20] = vectors[0], 0
    rows = list(enumerate(vectors.tolist(), start=-50))
    result_df = find_top_k_inner_products(
        table(spark, rows[::20]), table(spark, rows), 5, *sizes
    )
    assert bag(result_df) == bag(brute_force_top_k(rows[::20], rows, 5))


def test_search_prunes_most_inner_products_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 16))[np.arange(9000) % 60]
    vectors += 0.05 * rng.normal(size=(9000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    top_k = MetricTree(np.arange(9000), vectors).search(
        np.full(100, -1), vectors[:100], 5
    )
    assert (top_k.ids == np.argsort(-vectors[:100] @ vectors.T)[:, :5]).all()
    assert top_k.products_computed < 0.2 * 100 * 9000


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5, -1.0]), (3, [0.0, 0.0])]
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e200, 1.0],
        [1.0],
        [],
    ]
    df = table(
        spark,
        [*valid_rows, *valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        "double",
    )
    assert bag(find_top_k_inner_products(df, df, 5)) == bag(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_handles_empty_queries_or_corpus(spark):
    vectors_df = table(spark, [(1, [1]), (2, [2])])
    empty_df = table(spark, [])
    assert find_top_k_inner_products(empty_df, vectors_df, 5).count() == 0
    assert find_top_k_inner_products(vectors_df, empty_df, 5).count() == 0
