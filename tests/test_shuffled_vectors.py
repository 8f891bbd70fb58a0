"""Unmatched vectors, postings and texts are not shuffled."""

from phrasemill.operators.joins import enrich_pairs
from phrasemill.similarity import Scope, find_similar
from phrasemill.similarity.components import find_similarity_components
from tests.compare import assert_same_rows
from tests.costs import make_mostly_disjoint_vectors, measured

N_VECTORS = 2000
TERM_BYTES = N_VECTORS * 20 * 128


def test_components_shuffle_only_candidate_weights(spark):
    with measured(spark) as metrics:
        labels = find_similarity_components(
            make_mostly_disjoint_vectors(spark, N_VECTORS), 0.75
        )
    sizes = labels.groupBy("component").count().selectExpr("count AS size")
    assert_same_rows(sizes.groupBy("size").count(), [(1, N_VECTORS - 2), (2, 1)])
    assert metrics["bytes"] < TERM_BYTES / 2


def test_similarity_join_shuffles_only_candidate_weights(spark):
    vectors = make_mostly_disjoint_vectors(spark, N_VECTORS)
    with measured(spark) as metrics:
        links = find_similar(
            None, None, scope=Scope.ACROSS_GROUPS, vectors=vectors
        ).links
        assert_same_rows(
            links.select("vector_id_a", "vector_id_b", "score"), [(0, 1, 1.0)]
        )
    assert metrics["bytes"] < TERM_BYTES / 2


def test_enrich_pairs_shuffles_only_matched_texts(spark):
    texts = spark.range(N_VECTORS).selectExpr(
        "nullif(id, 0) AS key", "string(id) AS text"
    )
    pairs = spark.createDataFrame(
        [(1, 2), (1, 2), (None, 3), (4, -1)], "id_a long, id_b long"
    )
    with measured(spark) as metrics:
        enriched = (
            enrich_pairs(pairs, texts, "key", ["text"])
            .select("text_a", "text_b")
            .collect()
        )
    assert sorted(enriched) == [("0", "3"), ("1", "2"), ("1", "2")]
    assert metrics["rows"] < N_VECTORS / 10


def test_postings_in_singleton_buckets_are_only_counted(spark):
    vectors = make_mostly_disjoint_vectors(spark, N_VECTORS)
    with measured(spark) as metrics:
        assert_same_rows(find_similar(None, None, vectors=vectors).candidates, [(0, 1)])
    n_postings = 9 * N_VECTORS
    assert metrics["rows"] < 1.5 * n_postings
