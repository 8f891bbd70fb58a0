"""Task-local weighting and pairing preserve results and avoid joins for non-skewed buckets."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, posexplode

from phrasemill.similarity import Corpus, ExactSearch, find_similar, sifting, weighing
from tests.brute_force import similar_pairs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("per_group", [True, False])
def test_blockwise_weighting_matches_idf_join(spark, monkeypatch, per_group):
    monkeypatch.setattr(weighing, "_BLOCK_ENTRIES", 150)
    monkeypatch.setattr(weighing, "_MANY_COPIES", 20)
    rng = random.Random(0)
    teams = ["big"] * 20 + [None] * 5 + list("abcdefgh")
    bags = [rng.choices("klmnopqrstuvw", k=rng.randrange(6)) for _ in range(200)]
    rows = [
        (key, rng.choice(teams), bag)
        for key, bag in enumerate(bags + [["k", "z"]] * 100)
    ]
    documents = spark.createDataFrame(
        rows + rows[-3:], "key long, team string, bag array<string>"
    )
    corpus = Corpus.from_terms(documents, "key", col("bag"), "team")
    idf = corpus.fit_idf(per_group)
    blockwise_weights, joined_weights = (
        corpus.vectors(model).select(
            "vector_id", "group", "copies", posexplode("weights")
        )
        for model in (idf, replace(idf, fitted_on=None))
    )
    assert_same_rows(blockwise_weights, joined_weights)


def test_buckets_of_short_and_long_vectors_are_paired_without_a_join(spark):
    rng = random.Random(0)
    generated = [
        {
            term: 0.5 + rng.random()
            for term in rng.sample(range(max(40, 2 * size)), size)
        }
        for size in [5] * 500 + [90, 98, 100, 300] * 2
    ]
    generated += [
        dict(list(vector.items())[len(vector) // 10 :]) for vector in generated[-8:]
    ]
    vectors = dict(enumerate(generated))
    rows = [
        (key, *entry) for key, vector in vectors.items() for entry in vector.items()
    ]
    corpus = Corpus.from_entries(
        spark.createDataFrame(rows, ["key", "term", "weight"]), "key"
    )
    search = ExactSearch(tile_side=40)
    matches = find_similar(corpus, None, search=search)
    expected = [(*pair, score) for pair, score in similar_pairs(vectors).items()]
    assert_same_rows(matches.pairs(), expected)
    assert search.buckets(matches.vectors, 0.75, lit(0)).postings.isEmpty()


def test_long_vectors_that_only_share_a_rare_term_are_never_scored(spark, monkeypatch):
    monkeypatch.setattr(sifting, "_BLOCK_ENTRIES", 5000)
    positions_expr = "explode(sequence(1, 600 + id div 38)) AS place"
    entries = spark.range(40).selectExpr("id", positions_expr)
    entries = entries.selectExpr(
        "id", "pmod(hash(id % 38, place), 4000) AS term", "1D AS weight"
    )
    matches = find_similar(Corpus.from_entries(entries.distinct(), "id"), None)
    assert_same_rows(matches.pairs().drop("score"), [(0, 38), (1, 39)])
    assert matches.candidates.count() == 2
