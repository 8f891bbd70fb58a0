"""Exact search for each vector's earliest match in another group, without scoring all pairs.

Each vector's earliest likely candidate is scored first, and the rest only if it does not match.

The remaining buckets are scanned in time order, in blocks that grow with each pass. A vector stops
probing a bucket once no remaining member is earlier than its best match, so in a cluster of
near-duplicates almost all vectors stop after the first few members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from phrasemill.functions.measures import round_score
from phrasemill.operators.joins import join_dimension, prefilter_by_bitmap, with_suffix
from phrasemill.operators.ranking import number_within_groups, top_k
from phrasemill.similarity import join
from phrasemill.similarity.buckets import PAIR, Buckets
from phrasemill.similarity.outlines import may_reach
from phrasemill.similarity.prefixes import ExactSearch
from phrasemill.workspace import materialize_as_table

_GROWTH_FACTOR = 8


def find_earliest_matches(
    vectors: DataFrame,
    time_ranges: DataFrame,
    min_cosine: float,
    search: ExactSearch = ExactSearch(),
) -> DataFrame:
    """Return each ``vector_id`` with its ``match``, a struct of ``first``, ``group`` and ``score``.

    Terms in ``vectors`` must be sorted rarest first. Only vectors with ``first`` and ``last``
    values in ``time_ranges`` are considered; these can be of any orderable type. A match counts
    only if its ``first`` is before the vector's ``last``.
    """
    buckets = search.buckets(vectors, min_cosine, lit(0))
    a, b = PAIR
    cross_group_pairs = buckets.likely.where("group_a <> group_b")
    cross_group_pairs = materialize_as_table(cross_group_pairs.select(*PAIR).distinct())
    likely_pairs = cross_group_pairs.selectExpr(
        f"stack(2, {a}, {b}, {b}, {a}) AS ({a}, {b})"
    )
    candidate_ids = buckets.postings.select("vector_id").union(likely_pairs.select(a))
    vectors = materialize_as_table(
        prefilter_by_bitmap(vectors, candidate_ids).join(time_ranges, "vector_id")
    )
    matches = _find_earliest_in_pairs(likely_pairs, vectors, min_cosine)
    if buckets.postings.isEmpty():
        return matches

    postings = join_dimension(
        buckets.postings, vectors.select("vector_id", "first", "last"), "vector_id"
    )
    has_multiple_groups = (F.min("group") != F.max("group")).alias("is_mixed")
    multi_group_buckets = (
        postings.groupBy("bucket").agg(has_multiple_groups).where("is_mixed")
    )
    members = materialize_as_table(
        join_dimension(postings, multi_group_buckets, "bucket", "semi")
    )
    members = number_within_groups(members, "bucket", ["first"], "place", "row")
    members = materialize_as_table(
        members.withColumn("previous", lit(None).cast("long"))
    )
    condition = expr("group_a <> group_b AND first_b < last_a") & may_reach(min_cosine)

    probes, start, end = members, 0, _GROWTH_FACTOR
    while True:
        block = members.where(col("place").between(start, end - 1))
        sides = (Buckets.of(side, search.tile_side) for side in (probes, block))
        new_matches = _score_candidate_matches(
            Buckets.pairs_with(*sides, condition), vectors, min_cosine
        )
        matches = _select_earliest_match(new_matches.union(matches))

        next_times = members.where(col("place") == end).selectExpr(
            "bucket", "first AS next"
        )
        probe_state = join_dimension(
            join_dimension(probes, next_times, "bucket"), matches, "vector_id", "left"
        )
        probes = materialize_as_table(
            probe_state.where("next < nvl(match.first, last)").drop("next", "match")
        )
        if probes.isEmpty():
            return matches
        start, end = end, end * _GROWTH_FACTOR


def _find_earliest_in_pairs(
    pairs: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    for suffix, time_column in (("_a", "last"), ("_b", "first")):
        times = with_suffix(vectors.select("vector_id", time_column), suffix)
        pairs = join_dimension(pairs, times, "vector_id" + suffix)
    pairs = materialize_as_table(pairs.where("first_b < last_a").drop("last_a"))
    earliest_candidates = top_k(pairs, [PAIR[0]], ["first_b"], 1)
    matches = _select_earliest_match(
        _score_candidate_matches(earliest_candidates, vectors, min_cosine)
    )
    unmatched = join_dimension(
        pairs, matches.select(col("vector_id").alias(PAIR[0])), PAIR[0], "anti"
    )
    unmatched = materialize_as_table(unmatched.select(*PAIR))
    required_vectors = prefilter_by_bitmap(
        vectors, unmatched.select(explode(array(*PAIR)).alias("vector_id"))
    )
    return _select_earliest_match(
        _score_candidate_matches(unmatched, required_vectors, min_cosine).union(matches)
    )


def _score_candidate_matches(
    pairs: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    scored_pairs = join.scored(pairs.select(*PAIR), vectors, vectors)
    return scored_pairs.where(round_score("score") >= min_cosine).selectExpr(
        "vector_id_a AS vector_id",
        "struct(first_b AS first, group_b AS group, score) AS match",
    )


def _select_earliest_match(matches: DataFrame) -> DataFrame:
    return materialize_as_table(
        matches.groupBy("vector_id").agg(F.min("match").alias("match"))
    )
