"""Queries over hash buckets match a pure-Python MurmurHash3 implementation."""

import pytest

from tests.brute_force import bucket_counts, murmur3

QUERIES = (
    "hashed_term_counts",
    "hashed_post_counts",
    "review_matrix_entries",
    "hash_collision_report",
    "post_tfidf_features",
    "post_bucket_weights",
)


@pytest.fixture(scope="module", params=["odd", "sample", "empty"])
def data(request):
    results = request.getfixturevalue(request.param)
    results.compute(QUERIES)
    return results


def to_sparse_arrays(terms):
    counts = bucket_counts(terms)
    return sorted(counts), [counts[bucket] for bucket in sorted(counts)]


def test_murmur3_matches_known_buckets():
    expected = {"tax": 184523, "jobs": 68080, "wages": 202539, "été": 207973}
    assert {term: murmur3(term) % 2**18 for term in expected} == expected
