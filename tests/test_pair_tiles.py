"""Tiled pair scoring matches join-based scoring without copying the weights for each pair."""

from phrasemill.similarity import Scope, find_similar, pair_tiles
from phrasemill.similarity.join import scored
from tests.compare import assert_same_rows
from tests.costs import make_mostly_disjoint_vectors, measured


def test_weights_of_identical_vectors_are_not_shuffled_per_pair(spark, configure):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    authors = spark.range(200).selectExpr("id AS vector_id", "id AS `group`")
    vectors = authors.crossJoin(
        make_mostly_disjoint_vectors(spark, 1).select("copies", "weights")
    ).coalesce(2)
    matches = find_similar(None, None, scope=Scope.ACROSS_GROUPS, vectors=vectors)
    with measured(spark) as metrics:
        assert matches.neighbours().count() == 200 * 199
    assert metrics["bytes"] < 200 * 199 / 2 * 100


def test_tiled_scores_match_join_with_duplicate_or_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(pair_tiles, "_BLOCK_ENTRIES", 20)
    vectors = spark.range(40).selectExpr(
        "nullif(id % 30, 7) AS vector_id",
        "nullif(string(id % 3), '0') AS `group`",
        "map(id % 5, 0.6D, 5 + id % 4, -0.5D, 9L, id / 100) AS weights",
    )
    pairs = spark.range(1000).selectExpr(
        "nullif(id % 32, 7) vector_id_a", "id % 31 vector_id_b"
    )
    joined = scored(pairs, vectors, vectors).drop("weights_a", "weights_b")
    assert_same_rows(
        pair_tiles.compute_dot_products(pairs, vectors).select(*joined.columns), joined
    )
