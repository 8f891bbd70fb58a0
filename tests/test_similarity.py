"""Test similarity joins against brute force, including skewed buckets and many duplicates."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit

from phrasemill.operators import joins
from phrasemill.reports import messages, similar_texts
from phrasemill.similarity import (
    Corpus,
    ExactSearch,
    Scope,
    buckets,
    find_similar,
    join,
    prefixes,
)
from phrasemill.similarity.components import find_similarity_components
from phrasemill.similarity.join import LINK, expand_to_document_pairs
from phrasemill.sources.tables import DataFolder
from phrasemill.workspace import materialize
from tests.brute_force import dot, similar_pairs, normalize_vectors
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def vectors():
    """Short and long vectors, some with negative or zero weights, and many variations of a few."""
    rng, generated = random.Random(0), []
    for size in [1, 2, 3, 5, 8, 12] * 12 + [40, 150, 400]:
        terms = {f"t{int(900 ** rng.random())}" for _ in range(size)}
        scales = [-1, 0, 1, 1, 2, 9]
        generated.append(
            {term: rng.choice(scales) * rng.random() for term in sorted(terms)}
        )
    for original in generated[-5:] * 25 + generated:
        noise = rng.choice([0, 0, 0.2, 0.5])
        sampled = {
            t: w for t, w in original.items() if rng.random() >= noise
        } or original
        generated.append(
            {term: weight * rng.gauss(1, noise) for term, weight in sampled.items()}
        )
    return dict(zip(rng.sample(range(1000), len(generated)), generated))


@pytest.fixture(scope="module")
def entries(spark, vectors):
    rows = [
        (key, key % 3, *entry)
        for key, vector in vectors.items()
        for entry in vector.items()
    ]
    return spark.createDataFrame(rows, "key long, team int, term string, weight double")


@pytest.fixture(scope="module")
def corpus(entries):
    return Corpus.from_entries(entries, "key", "team")


def as_rows(scores):
    return [(*pair, score) for pair, score in scores.items()]


@pytest.mark.parametrize(
    ("min_cosine", "tile_side"), [(0.2, 2048), (0.75, 4), (1.0, 2048)]
)
def test_exact_search_matches_brute_force(corpus, vectors, min_cosine, tile_side):
    matches = find_similar(corpus, None, min_cosine, search=ExactSearch(tile_side))
    assert_same_rows(matches.pairs(), as_rows(similar_pairs(vectors, min_cosine)))


def test_finds_long_uniform_vectors_with_saturated_sketches(spark):
    terms_expr = "explode(sequence(id * 500, id * 500 + 4999)) AS term"
    corpus = Corpus.from_entries(
        spark.range(4).selectExpr("id", terms_expr, "1D AS weight"), "id"
    )
    expected = [(0, 1, 0.9), (1, 2, 0.9), (2, 3, 0.9), (0, 2, 0.8), (1, 3, 0.8)]
    assert_same_rows(find_similar(corpus, None, 0.8).pairs(), expected)


@pytest.mark.parametrize("min_cosine", [0.6, 0.8])
def test_multi_term_keys_reduce_comparisons_without_losing_pairs(
    spark, monkeypatch, min_cosine
):
    monkeypatch.setattr(prefixes, "_POSTING_COST", 0)
    rng = random.Random(1)
    small_vocab_vectors = {
        key: {term: 0.5 + rng.random() for term in rng.sample(range(60), size)}
        for key, size in enumerate(
            rng.choices([1, 2, 3, 4, 5, 6], [1, 2, 9, 9, 9, 9], k=1500)
        )
    }
    rows = [
        (key, *entry)
        for key, vector in small_vocab_vectors.items()
        for entry in vector.items()
    ]
    corpus = Corpus.from_entries(
        spark.createDataFrame(rows, ["key", "term", "weight"]), "key"
    )
    matches = find_similar(corpus, None, min_cosine, search=ExactSearch(tile_side=4))
    assert_same_rows(
        matches.pairs(), as_rows(similar_pairs(small_vocab_vectors, min_cosine))
    )

    def count_comparisons(max_key_terms):
        bucketed = ExactSearch(4, max_key_terms).buckets(
            matches.vectors, min_cosine, lit(0)
        )
        return sum(
            n * (n - 1)
            for _, n in bucketed.postings.groupBy("bucket").count().collect()
        )

    assert count_comparisons(max_key_terms=3) < count_comparisons(max_key_terms=1) / 2


@pytest.mark.parametrize("min_cosine", [0.75, 0.97])
def test_components_are_exact_when_skewed_buckets_are_sampled(
    corpus, vectors, min_cosine
):
    components = {key: {key} for key in normalize_vectors(vectors)}
    for a, b in similar_pairs(vectors, min_cosine):
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    vectors_df = corpus.vectors(None, rarest_first=True)
    labels = find_similarity_components(
        vectors_df, min_cosine, ExactSearch(tile_side=4)
    )
    members = corpus.members().join(labels, "vector_id")
    actual = members.groupBy("component").agg(collect_set("id")).collect()
    assert {frozenset(ids) for _, ids in actual} == set(
        map(frozenset, components.values())
    )


def test_clusters_near_duplicates_without_scoring_all_pairs(spark, text):
    slogan = " ".join(f"slogan{i}" for i in range(12))
    posts = spark.range(60_000).selectExpr(
        "id AS post_id",
        "concat('author', id div 3) AS handle",
        f"concat(if(id % 3 = 0, '{slogan} ', ''), 'unique', id) AS text",
    )
    clustered_posts = (
        messages.clusters(posts, text).where("n_posts > 1").drop("post_id")
    )
    assert collect_rows(clustered_posts.distinct()) == [(0, 20_000, 20_000)]


@pytest.mark.parametrize("scope", [Scope.WITHIN_GROUPS, Scope.ACROSS_GROUPS])
def test_scoped_search_expands_duplicates_across_chunks(corpus, vectors, scope):
    links = find_similar(corpus, None, scope=scope).links.select(*LINK, "score")
    within_groups = scope is Scope.WITHIN_GROUPS
    all_pairs = as_rows(similar_pairs(vectors))
    expected = [
        (a, b, score) for a, b, score in all_pairs if (a % 3 == b % 3) == within_groups
    ]
    assert_same_rows(expand_to_document_pairs(links, corpus, chunk_ids=2), expected)


@pytest.mark.parametrize("max_broadcast", [100, 0], ids=["broadcast", "shuffled"])
def test_tiles_cover_all_pairs_in_skewed_bucket(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    bucketed = spark.range(40).selectExpr(
        "id vector_id", "array(greatest(id div 2, 14)) buckets"
    )
    all_buckets = buckets.Buckets.of(buckets.to_postings(bucketed), tile_side=4)
    subset = buckets.Buckets.of(
        all_buckets.postings.where("vector_id < 2"), tile_side=4
    )
    expected = [
        (a, b)
        for a in range(40)
        for b in range(40)
        if max(a // 2, 14) == max(b // 2, 14)
    ]
    assert_same_rows(
        all_buckets.pairs(lit(True)), [(a, b) for a, b in expected if a < b]
    )
    assert_same_rows(all_buckets.pairs_with(all_buckets, lit(True)), expected)
    assert_same_rows(
        subset.pairs_with(all_buckets, lit(True)),
        [(a, b) for a, b in expected if a < 2],
    )


class TestTwentyThousandRewordings:
    """All near-duplicates are pairwise similar, but only dozens of pairs are scored per post."""

    COUNT = 20_000

    @pytest.fixture
    def wordings(self):
        """Word IDs for each near-duplicate: 22 of 24 shared words plus one of 200 others."""
        rng = random.Random(0)
        return [
            [*rng.sample(range(24), 22), 24 + rng.randrange(200)]
            for _ in range(self.COUNT)
        ]

    @pytest.fixture
    def posts(self, spark, wordings):
        texts = [" ".join(f"w{n}" for n in word_ids) for word_ids in wordings]
        texts += [f"unique{n}" for n in range(self.COUNT)]
        return spark.createDataFrame(
            enumerate(texts), "post_id long, text string"
        ).selectExpr(
            "*",
            f"string(post_id % {self.COUNT}) AS handle",
            "printf('2024-01-01T%02d:%02d:%02d',"
            " post_id div 3600, post_id div 60 % 60, post_id % 60) time",
        )

    @pytest.fixture
    def scored_pairs(self, monkeypatch):
        pair_counts, original_scored = [], join.scored

        def scored_spy(pairs, *args):
            pairs = materialize(pairs)
            pair_counts.append(pairs.count())
            return original_scored(pairs, *args)

        monkeypatch.setattr(join, "scored", scored_spy)
        return pair_counts

    def held(self, wordings):
        term_matrix = np.zeros((self.COUNT, 224))
        np.put_along_axis(term_matrix, np.array(wordings), 1, axis=1)
        return term_matrix

    def test_earliest_sources(self, posts, text, wordings, scored_pairs):
        cosines = self.held(wordings)[1:] @ self.held(wordings)[0] / 23
        expected = [
            (n, 0, n, cosine) for n, cosine in enumerate(cosines.tolist(), start=1)
        ]
        assert_same_rows(
            messages.find_earliest_sources(posts, text).drop("handle", "source_handle"),
            expected,
        )
        assert sum(scored_pairs) < 30 * self.COUNT

    def test_nearest_posts(self, posts, text, wordings, scored_pairs):
        actual = (
            similar_texts.find_nearest_posts(posts, text)
            .where("post_id < 300")
            .collect()
        )
        assert sum(scored_pairs) < 150 * self.COUNT
        weights = self.held(wordings) * np.log(
            (2 * self.COUNT + 1) / (self.held(wordings).sum(0) + 1)
        )
        weights /= np.linalg.norm(weights, axis=1, keepdims=True)
        cosines = weights[:300] @ weights.T
        fifth_best = np.sort(cosines)[:, -6]
        assert all(row.score == pytest.approx(cosines[row[:2]]) for row in actual)
        assert (
            sum(row.score >= fifth_best[row.post_id] - 1e-9 for row in actual)
            >= 0.85 * 5 * 300
        )


class TestAThirdOfAllPostsAreCopies:
    """Enumerating the 200 million duplicate pairs would take hours; these reports take seconds."""

    COPIES = 20_000

    @pytest.fixture
    def posts(self, spark):
        return spark.range(3 * self.COPIES).selectExpr(
            "id AS post_id",
            "if(id % 2 = 0, 'even', 'odd') AS handle",
            "if(id % 3 = 0, 'the same old slogan', concat('unique', id)) AS text",
            "if(id < 3, '2024-01-01T00:00:00', '2024-01-01T00:01:00') AS time",
        )

    def test_repetition_rates(self, posts, text):
        half = self.COPIES // 2
        stats = (3 * half, half * (half - 1) // 2, half, 1 / 3)
        assert_same_rows(
            messages.compute_repetition_rates(posts, text),
            [("even", *stats), ("odd", *stats)],
        )

    def test_author_overlap(self, posts, text):
        half = self.COPIES // 2
        assert_same_rows(
            messages.compute_author_overlap(posts, text),
            [("even", "odd", half**2, half, half, 1.0)],
        )

    def test_earliest_sources(self, posts, text):
        by_source = messages.find_earliest_sources(posts, text).groupBy(
            "handle", "source_id", "lag_seconds"
        )
        assert collect_rows(by_source.count()) == [("odd", 0, 60, self.COPIES // 2)]

    def test_clusters(self, posts, text):
        clustered_posts = messages.clusters(posts, text).where("n_posts > 1")
        sizes = clustered_posts.groupBy("cluster_id", "n_posts", "n_authors").count()
        assert collect_rows(sizes) == [(0, self.COPIES, 2, self.COPIES)]

    def test_centrality(self, posts, text):
        by_centrality = messages.centrality(posts, text).groupBy(
            "n_similar", F.round("centrality", 6)
        )
        assert collect_rows(by_centrality.count()) == [
            (self.COPIES - 1, 1.0, self.COPIES)
        ]

    def test_nearest_posts(self, posts, text):
        nearest = similar_texts.find_nearest_posts(posts, text)
        neighbour_stats = nearest.agg(count("*"), F.max("neighbour_id"))
        assert collect_rows(neighbour_stats) == [(5 * self.COPIES, 15)]
