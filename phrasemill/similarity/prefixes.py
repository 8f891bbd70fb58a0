"""The exact search: prefix filtering, with longer keys where single terms are too common."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    col,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    map_keys,
    map_values,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from phrasemill.operators.joins import (
    join_dimension,
    prefilter_by_bitmap,
    canonicalize_pair,
)
from phrasemill.operators.relational import prepend_constant_column
from phrasemill.similarity.buckets import PAIR, TILE_SIDE, Buckets, to_postings
from phrasemill.similarity.long_vectors import FEW_LONG, find_long_vector_candidates
from phrasemill.similarity.outlines import (
    BOUND_SLACK,
    may_reach,
    signature_struct,
    compute_signatures,
)
from phrasemill.similarity.screening import ScreeningResult, screen_candidates
from phrasemill.similarity.search import POSTING_COLUMNS
from phrasemill.similarity.sifting import sifted
from phrasemill.similarity.suffixes import MAX_TERMS, meetings, pack_entries
from phrasemill.workspace import materialize, materialize_as_table

# Shuffling one more posting costs about as much as this many comparisons of outlines.
_POSTING_COST = 100


@dataclass(frozen=True)
class ExactSearch:
    """Prefix filtering, which misses no pair (Bayardo, Ma and Srikant, 2007).

    The cosine of two vectors is at most the length that either has left from their rarest shared
    term onwards. So a vector needs posting only under its rarest terms, until what is left of it
    is shorter than the threshold, and common terms hardly ever form a bucket.

    In a very large collection even rare terms have crowded buckets. The same bound limits which
    term two similar vectors can share next, so such a bucket is split by that term, again and
    again up to keys of ``max_key_terms`` terms: inside a task if it fits, and otherwise by joins.
    A bucket that would not shrink, because it is full of near copies, stays as it is and is tiled.
    """

    tile_side: int = TILE_SIDE
    max_key_terms: int = 4
    needs_term_order: ClassVar[bool] = True

    def candidates(
        self, vectors: DataFrame, min_cosine: float, arena: Column, keep: Column
    ) -> DataFrame:
        """See ``Search``."""
        buckets = self.buckets(vectors, min_cosine, arena, most_long=FEW_LONG)
        long = find_long_vector_candidates(
            vectors, prefix_keys(min_cosine, arena), min_cosine, arena
        )
        buckets = replace(buckets, likely=buckets.likely.unionByName(long))
        return buckets.candidates(min_cosine, keep)

    def candidates_of_new(
        self, new: DataFrame, old: DataFrame, min_cosine: float
    ) -> DataFrame:
        """The candidates that have a ``new`` end. Two ``old`` vectors are never compared."""
        new, old = (side.select("vector_id", "weights") for side in (new, old))
        vectors = prepend_constant_column(new, "group", True).union(
            prepend_constant_column(old, "group", False)
        )
        buckets = self.buckets(vectors, min_cosine, lit(0), is_new=col("group"))
        seekers = Buckets.of(buckets.postings.where(col("group")), self.tile_side)
        once = ~col("group_b") | (col(PAIR[0]) < col(PAIR[1]))
        tiled = buckets.sifted(
            seekers.pairs_with(buckets, once & may_reach(min_cosine))
        )
        return (
            buckets.likely.select(*PAIR)
            .union(tiled.select(*canonicalize_pair(*PAIR)))
            .distinct()
        )

    def buckets(
        self,
        vectors: DataFrame,
        min_cosine: float,
        arena: Column,
        is_new: Column | None = None,
        most_long: float = math.inf,
    ) -> ScreeningResult:
        """Any two similar vectors of one ``arena`` are a likely pair, or share a bucket.

        Given a condition ``is_new`` on the posted columns, that holds only where one is new.
        The caller pairs the long vectors of a bucket that has over ``most_long`` of them.
        """
        is_long = size("weights") > MAX_TERMS
        entries = when(~is_long, pack_entries("weights")).alias("entries")
        fewest = when(is_long, _min_shared_terms(min_cosine)).alias("fewest")
        described = materialize(
            assign_prefix_buckets(vectors, min_cosine, arena, entries, fewest)
        )
        suffix = F.slice("entries", col("at") + 1, array_size("entries")).alias(
            "suffix"
        )
        outline = when(isnull("entries"), signature_struct()).alias("outline")
        sent = to_postings(described).select(
            "bucket", *POSTING_COLUMNS, suffix, outline, "fewest"
        )
        if is_new is not None:
            sent = prefilter_by_bitmap(
                sent, sent.where(is_new).select("bucket")
            ).withColumn("is_new", is_new)
        likely, handed_back = screen_candidates(
            sent,
            partial(
                meetings, min_cosine, self.max_key_terms, self.tile_side, most_long
            ),
            described.count(),
            self.tile_side,
        )
        likely = sifted(likely, vectors, min_cosine)
        postings = to_postings(described.drop("entries", "fewest"))
        if handed_back is None:
            return ScreeningResult(postings.limit(0), None, self.tile_side, likely)
        postings = materialize_as_table(
            join_dimension(postings, handed_back, "bucket", "semi")
        )
        rest = self._split(postings, vectors, min_cosine)
        sift = partial(sifted, vectors=vectors, min_cosine=min_cosine)
        return ScreeningResult(
            rest.postings, rest.crowded, self.tile_side, likely, sift
        )

    def _split(
        self, postings: DataFrame, vectors: DataFrame, min_cosine: float
    ) -> Buckets:
        buckets = Buckets.of(
            postings.withColumn("earlier_mass", lit(0.0)), self.tile_side
        )
        for _ in range(1, self.max_key_terms):
            if buckets.crowded is None:
                break
            crowd = join_dimension(buckets.postings, buckets.crowded, "bucket")
            longer = materialize(_extend_prefix_keys(crowd, vectors, min_cosine))
            split = materialize(_find_buckets_to_split(longer))
            if split.isEmpty():
                break
            unsplit = join_dimension(
                buckets.postings, split.toDF("bucket"), "bucket", "anti"
            )
            parts = join_dimension(longer, split, "parent", "semi").select(
                *unsplit.columns
            )
            buckets = Buckets.of(
                materialize_as_table(unsplit.union(parts)), self.tile_side
            )
        return buckets


def assign_prefix_buckets(
    vectors: DataFrame, min_cosine: float, arena: Column, *more: Column
) -> DataFrame:
    """Each vector's outline, ``more`` columns and ``buckets``: one for each term of its prefix."""
    return compute_signatures(
        vectors,
        *POSTING_COLUMNS,
        prefix_keys(min_cosine, arena).alias("buckets"),
        *more,
    )


def prefix_keys(min_cosine: float, arena: Column) -> Column:
    """The buckets of a vector's ``weights``. Two similar vectors have one in common."""
    n_terms = _terms_to_cover(map_values("weights"), 1 - min_cosine**2 + BOUND_SLACK)
    prefix = F.slice(map_keys("weights"), 1, n_terms)
    return transform(prefix, lambda term: xxhash64(arena, term))


def _min_shared_terms(min_cosine: float) -> Column:
    """How many terms a vector shares with a similar one at least, were they its heaviest."""
    heaviest_first = sort_array(transform(map_values("weights"), F.abs), asc=False)
    return _terms_to_cover(heaviest_first, min_cosine**2 - BOUND_SLACK)


def _terms_to_cover(weights: Column, mass: Column | float) -> Column:
    """How many leading ``weights`` it takes for their squares to add up to ``mass``."""

    def take(state: Column, weight: Column) -> Column:
        taken = struct(
            (state.mass + weight * weight).alias("mass"), (state.n + 1).alias("n")
        )
        return when(state.mass < mass, taken).otherwise(state)

    return aggregate(weights, struct(lit(0.0).alias("mass"), lit(0).alias("n")), take).n


def _extend_prefix_keys(
    crowd: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Lengthen each posting's key by every term that can be the next one shared with a partner.

    A key ends with the term ``at`` some place, and ``earlier_mass`` sums the squared weights of
    its other terms. The place past the vector's end stands for sharing nothing further.
    """
    at, weights = col("at"), map_values("weights")
    key_mass = col("earlier_mass") + zeroifnull(get(weights, at) ** 2)
    later = F.slice(weights, at + 2, size(weights))
    reachable = aggregate(later, key_mass, lambda mass, weight: mass + weight * weight)
    may_skip = reachable - min_cosine**2 + 2 * BOUND_SLACK
    n_next = _terms_to_cover(array_append(later, 1.0), col("may_skip"))
    needed = prefilter_by_bitmap(
        vectors.select("vector_id", "weights"), crowd.select("vector_id")
    )
    return (
        join_dimension(crowd, needed, "vector_id")
        # As a generator's output, the sum is not copied into the loop that uses it.
        .withColumn("may_skip", explode(array(may_skip)))
        .withColumns({"parent": col("bucket"), "earlier_mass": key_mass})
        .withColumn("at", explode(sequence(at + 1, at + greatest(n_next, lit(1)))))
        .withColumn("bucket", xxhash64("parent", get(map_keys("weights"), at)))
        .drop("weights", "may_skip")
    )


def _find_buckets_to_split(longer: DataFrame) -> DataFrame:
    """Each ``parent`` bucket whose parts together are less work than the whole."""
    parts = longer.groupBy("parent", "size", "bucket").agg(
        count("*").cast("double").alias("n")
    )
    work = F.sum(col("n") * (col("n") + _POSTING_COST)).alias("work")
    cheaper = parts.groupBy("parent", "size").agg(work).where("work < pow(size, 2)")
    return cheaper.select("parent")
