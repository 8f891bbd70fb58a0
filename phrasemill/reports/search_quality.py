"""Recall and cost of approximate similarity search on posts, measured against the exact join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from phrasemill.functions.expressions import array_literal
from phrasemill.functions.measures import round_score
from phrasemill.functions.text import TextPreprocessor
from phrasemill.operators.relational import prepend_constant_column, union_all
from phrasemill.operators.tfidf import HASH_BUCKETS
from phrasemill.reports.similar_texts import match_posts
from phrasemill.similarity import (
    MIN_COSINE,
    Matches,
    SampledTermSearch,
    Scope,
    Search,
    SignatureSearch,
    find_similar,
)
from phrasemill.similarity.buckets import PAIR
from phrasemill.similarity.join import document_pair_count
from phrasemill.workspace import materialize

SCORE_BANDS = (75, 80, 85, 90, 95)


def recall_by_band(
    posts: DataFrame,
    text: TextPreprocessor,
    search: SignatureSearch = SignatureSearch(),
    bands: Sequence[int] = SCORE_BANDS,
) -> DataFrame:
    """Compute the recall of ``search`` per score band, keyed by its minimum cosine in percent."""
    ground_truth = match_posts(posts, text, min(bands) / 100)
    signatures = materialize(search.sign(ground_truth.vectors))
    links = search.distances(signatures, materialize(_ground_truth_links(ground_truth)))
    return _aggregate_by_band(links, array_min("distances") <= search.neighbours, bands)


def measure_recall_by_band(
    posts: DataFrame,
    text: TextPreprocessor,
    search: Search = SampledTermSearch(),
    bands: Sequence[int] = SCORE_BANDS,
) -> DataFrame:
    """Measure ``recall_by_band`` for any search by running it alongside the exact search."""
    min_cosine = min(bands) / 100
    ground_truth = match_posts(posts, text, min_cosine)
    candidates = search.candidates(ground_truth.vectors, min_cosine, lit(0), lit(True))
    links = _ground_truth_links(ground_truth).join(
        prepend_constant_column(candidates, "is_found", True), list(PAIR), "left"
    )
    return _aggregate_by_band(
        links, col("is_found") | (col(PAIR[0]) == col(PAIR[1])), bands
    )


def measure_recall_by_author(
    posts: DataFrame,
    text: TextPreprocessor,
    min_cosine: float = MIN_COSINE,
    search: Search = SampledTermSearch(),
) -> DataFrame:
    """Measure the per-author recall of the within-author and cross-author reports.

    A cross-author pair counts for both authors. Pairs are counted from links, never enumerated.
    """
    ground_truth = match_posts(posts, text, min_cosine, n_buckets=HASH_BUCKETS)
    idf = ground_truth.corpus.fit_idf()

    def run_search(scope: Scope) -> Matches:
        return find_similar(
            ground_truth.corpus,
            idf,
            min_cosine,
            scope,
            search,
            vectors=ground_truth.vectors,
        )

    def count_endpoints(matches: Matches, name: str) -> DataFrame:
        return matches.neighbours().select(
            col("group").alias("handle"),
            (col("group") == col("other_group")).alias("same_author"),
            (col("copies") * col("n_others")).alias(name),
        )

    retrieved = (
        count_endpoints(run_search(scope), "n_found")
        for scope in (Scope.WITHIN_GROUPS, Scope.ACROSS_GROUPS)
    )
    count_columns = ["n_true", "n_found"]
    endpoints = union_all(count_endpoints(ground_truth, "n_true"), *retrieved).fillna(
        0, count_columns
    )
    pair_counts = {
        name: expr(f"{name} div if(same_author, 2, 1)") for name in count_columns
    }
    return _aggregate_recall(endpoints, ["handle", "same_author"]).withColumns(
        pair_counts
    )


def _aggregate_by_band(
    links: DataFrame, is_found: Column, bands: Sequence[int]
) -> DataFrame:
    lower_bounds = array_literal(bands, "int")
    band = array_max(F.filter(lower_bounds, lambda bound: bound / 100 <= col("score")))
    n_found = when(is_found, col("n_true")).otherwise(0)
    counts = links.select(band.alias("band"), "n_true", n_found.alias("n_found"))
    empty_bands = links.sparkSession.range(1).select(
        explode(lower_bounds), lit(0), lit(0)
    )
    return _aggregate_recall(counts.union(empty_bands), ["band"])


def run_parameter_sweep(
    posts: DataFrame,
    text: TextPreprocessor,
    bits: Sequence[int] = (10, 20, 40),
    neighbours: Sequence[int] = (20, 50, 200),
    permutations: Sequence[int] = (2, 5, 10),
    min_cosine: float = MIN_COSINE,
    seed: int = 0,
) -> DataFrame:
    """Compute recall and the comparison count (``n_compared``) for every parameter combination.

    The exact join runs once and the vectors are sorted once per signature length. Recall for all
    neighbour and permutation counts is derived from the sort-order distances of the true pairs.
    """
    ground_truth = match_posts(posts, text, min_cosine)
    links = materialize(_ground_truth_links(ground_truth))
    signatures = materialize(
        SignatureSearch(max(bits), seed=seed).sign(ground_truth.vectors)
    )
    # Add a zero-count row so that every combination appears even if there are no similar pairs.
    placeholder = posts.sparkSession.sql("SELECT 0L AS n_true")

    def compute_distances(n_bits: int) -> DataFrame:
        search = SignatureSearch(n_bits, permutations=max(permutations), seed=seed)
        return prepend_constant_column(
            union_all(search.distances(signatures, links), placeholder), "bits", n_bits
        )

    grid = union_all(*map(compute_distances, bits))
    for name, values in (("neighbours", neighbours), ("permutations", permutations)):
        grid = grid.withColumn(name, explode(array_literal(values, "int")))
    is_found = array_min(F.slice("distances", 1, "permutations")) <= col("neighbours")
    counts = grid.withColumn("n_found", when(is_found, col("n_true")).otherwise(0))

    n = signatures.count()
    window_size = f"least(neighbours, {max(n - 1, 0)}L)"
    n_compared = expr(
        f"permutations * ({n}L * {window_size} - {window_size} * ({window_size} + 1) div 2)"
    )
    keys = ["bits", "neighbours", "permutations", "n_compared"]
    return _aggregate_recall(counts.withColumn("n_compared", n_compared), keys)


def _ground_truth_links(ground_truth: Matches) -> DataFrame:
    score = round_score("score").alias("score")
    return ground_truth.scores.select(
        *PAIR, document_pair_count().alias("n_true"), score
    )


def _aggregate_recall(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_true", "n_found"))
    )
    return totals.withColumn("recall", try_divide("n_found", "n_true")).orderBy(*keys)
