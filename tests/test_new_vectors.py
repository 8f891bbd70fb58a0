"""Incremental search generates new-new and new-old candidate pairs, but no old-old pairs."""

import random

import pytest

from phrasemill.similarity import Corpus, ExactSearch
from phrasemill.workspace import materialize_as_table
from tests.brute_force import similar_pairs


@pytest.mark.parametrize("tile_side", [4, 2048], ids=["tiles", "tasks"])
def test_candidates_include_all_new_similar_pairs_and_no_old_pairs(spark, tile_side):
    rng = random.Random(0)
    raw_vectors = {
        key: {term: 0.5 + rng.random() for term in rng.sample(range(16), 4)}
        for key in range(200)
    }
    rows = [
        (key, *entry) for key, vector in raw_vectors.items() for entry in vector.items()
    ]
    corpus = Corpus.from_entries(
        spark.createDataFrame(rows, ["key", "term", "weight"]), "key"
    )
    vectors = materialize_as_table(corpus.vectors(None, rarest_first=True))
    new_df = vectors.where("vector_id % 4 = 0")
    old_df = vectors.where("vector_id % 4 > 0")
    candidates = (
        ExactSearch(tile_side).candidates_of_new(new_df, old_df, 0.75).collect()
    )
    expected = {
        (a, b) for a, b in similar_pairs(raw_vectors) if a % 4 == 0 or b % 4 == 0
    }
    assert expected and expected <= set(candidates)
    assert len(set(candidates)) == len(candidates)
    assert all(a < b and (a % 4 == 0 or b % 4 == 0) for a, b in candidates)
