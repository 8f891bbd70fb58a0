"""Finding the earliest match of a vector scores only a few candidate pairs."""

from phrasemill.reports import messages
from phrasemill.similarity import join
from phrasemill.similarity.earliest import find_earliest_matches
from tests.compare import assert_same_rows
from tests.costs import make_mostly_disjoint_vectors, measured


def test_scores_only_earliest_candidate_source(spark, text, monkeypatch):
    pair_counts, original_scored = [], join.scored
    monkeypatch.setattr(
        join,
        "scored",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_scored(pairs, *args),
    )
    # Synthetic posts: each of 30 authors posts the same slogan and one unique text.
    posts = spark.range(60).selectExpr(
        "id AS post_id",
        "string(id % 30) AS handle",
        "if(id < 30, 'bright green slogan', concat('unique', id)) AS text",
        "printf('2024-01-01T00:00:%02d', id) AS time",
    )
    actual = messages.find_earliest_sources(posts, text).select("post_id", "source_id")
    assert_same_rows(actual, [(post_id, 0) for post_id in range(1, 30)])
    assert sum(pair_counts) == 29


def test_vectors_without_candidate_source_are_not_shuffled(spark):
    spans = spark.range(2000).selectExpr("id AS vector_id", "id AS first", "id AS last")
    with measured(spark) as metrics:
        actual = find_earliest_matches(
            make_mostly_disjoint_vectors(spark, 2000), spans, 0.75
        )
    assert_same_rows(actual.select("vector_id", "match.first"), [(1, 0)])
    assert metrics["bytes"] < 2000 * 20 * 128 / 2
