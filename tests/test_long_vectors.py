"""Long vectors are compared in tiles that emit only likely matches as candidate pairs."""

import random

import pytest

from phrasemill.similarity import Corpus, Scope, find_similar, long_vectors, prefixes
from tests.brute_force import similar_pairs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("scope", list(Scope))
def test_long_vectors_with_shared_terms_avoid_pairwise_enumeration(
    spark, monkeypatch, scope
):
    monkeypatch.setattr(long_vectors, "_BLOCK_ENTRIES", 6000)
    candidate_counts = []
    original_sifted = prefixes.sifted
    monkeypatch.setattr(
        prefixes,
        "sifted",
        lambda df, *args: candidate_counts.append(df.count())
        or original_sifted(df, *args),
    )
    rng = random.Random(0)
    vectors = [
        {term: 0.5 + rng.random() for term in rng.sample(range(900), 130)}
        for _ in range(120)
    ]
    vectors += [
        dict(list(vector.items())[offset:])
        for offset, vector in enumerate(vectors[:70], start=1)
    ]
    groups = [rng.choice("ab") for _ in vectors]
    rows = [
        (key, groups[key], *entry)
        for key, vector in enumerate(vectors)
        for entry in vector.items()
    ]
    entries = spark.createDataFrame(rows, ["key", "team", "term", "weight"])
    matches = find_similar(
        Corpus.from_entries(entries, "key", "team"), None, scope=scope
    )
    expected = [
        (a, b, score)
        for (a, b), score in similar_pairs(dict(enumerate(vectors))).items()
        if scope is Scope.ALL
        or (groups[a] == groups[b]) == (scope is Scope.WITHIN_GROUPS)
    ]
    assert_same_rows(matches.pairs(), expected)
    assert sum(candidate_counts) < 15_000
