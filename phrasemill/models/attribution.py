"""Authorship attribution from post text, for any number of authors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log1p,
    struct,
    when,
)

from phrasemill.functions.measures import SCORE_DECIMALS, round_score
from phrasemill.functions.text import TextPreprocessor
from phrasemill.llm import ragged
from phrasemill.llm.tasks import Columns
from phrasemill.operators.blocks import (
    hash_block_id,
    partition_by_block,
    map_cogrouped_blocks,
    slice_by_cost,
)
from phrasemill.operators.joins import (
    broadcast_if_small,
    join_dimension,
    build_key_prefilter,
    overall,
)
from phrasemill.operators.ranking import top_k
from phrasemill.operators.relational import union_all
from phrasemill.workspace import materialize_as_table

# Target number of votes shuffled to each block of posts, and aggregated per batch within a block.
_VOTES_PER_BLOCK = 4_000_000
_VOTES_PER_BATCH = 1 << 18

# Scoring one candidate for a post costs about as much as increasing the depth by this amount.
_DEPTH_PER_CANDIDATE = 4


@dataclass(frozen=True)
class AuthorModel:
    """Author classifier based on weighted term voting.

    ``votes`` holds a weight per term and author, based on the author's share of the term's uses.
    The prediction is the author with the highest total over a post's terms. Posts with no votes
    fall back to ``busiest``, the author with the most training posts.
    """

    text: TextPreprocessor
    votes: DataFrame
    busiest: str | None

    @classmethod
    def fit(
        cls, training: DataFrame, text: TextPreprocessor, smoothing: float = 1.0
    ) -> AuthorModel:
        """Fit on ``handle`` and ``text``. ``smoothing`` is added to each term's total count."""
        authors = broadcast_if_small(
            training.groupBy("handle").agg(count("*").alias("n_posts"))
        )
        author_terms = training.select("handle", _explode_distinct_terms(text))
        term_counts = materialize_as_table(
            author_terms.groupBy("term", "handle").agg(count("*").alias("n"))
        )
        term_totals = term_counts.groupBy("term").agg(F.sum("n").alias("n_all"))

        # Weight each share by log(1 + lift), or the most frequent author would win on any text.
        log_lift = log1p(
            expr("n / n_all / n_posts") * overall(authors, F.sum("n_posts"))
        )
        vote = col("n") / (col("n_all") + smoothing) * log_lift
        term_stats = join_dimension(
            join_dimension(term_counts, authors, "handle"), term_totals, "term"
        )
        top_author = authors.orderBy(desc("n_posts"), "handle").first()
        votes = materialize_as_table(
            term_stats.select("term", "handle", vote.alias("vote"))
        )
        return cls(text, votes, top_author and top_author.handle)

    def predict(self, posts: DataFrame, depth: int = 8) -> DataFrame:
        """Add ``predicted_handle``, the exact top-scoring author, breaking ties by handle.

        The first pass sums only each term's top ``depth`` votes (Fagin, Lotem and Naor, 2003).
        If that narrows a post to a few candidates, their full scores are computed. The remaining
        posts are retried at a greater depth.
        """
        terms = array_distinct(self.text.terms("text")).alias("terms")
        pending = materialize_as_table(posts.select("post_id", terms))
        resolved = []
        while True:
            candidates = materialize_as_table(self._standings(pending, depth))
            resolved.append(candidates.where("contenders IS NOT NULL"))
            pending = candidates.where("contenders IS NULL").drop("contenders")
            depth = 8 * depth
            if pending.isEmpty():
                break
        predicted_handle = coalesce("winner", lit(self.busiest).cast("string"))
        predictions = posts.join(self._winners(union_all(*resolved)), "post_id", "left")
        return predictions.select(
            *posts.columns, predicted_handle.alias("predicted_handle")
        )

    def _standings(self, posts: DataFrame, depth: int) -> DataFrame:
        """Return each post's candidate authors as ``contenders``, or null if there are too many.

        ``terms`` is populated only for posts that need further scoring.
        """
        post_terms = posts.select("post_id", explode("terms").alias("term"))
        term_counts = materialize_as_table(
            post_terms.groupBy("term").agg(count("*").alias("n_uses"))
        )
        votes = build_key_prefilter(term_counts, ["term"])(self.votes)
        top_votes = top_k(votes, ["term"], [desc("vote"), "handle"], depth + 1)
        is_within_depth = col("rank") <= depth
        vote_lists = top_votes.groupBy("term").agg(
            collect_list(when(is_within_depth, struct("handle", "vote"))).alias(
                "listed"
            ),
            # The largest excluded vote is an upper bound on all remaining votes.
            F.max(when(~is_within_depth, col("vote")).otherwise(0.0)).alias("cutoff"),
        )
        vote_lists = vote_lists.select(
            "term", "listed.handle", "listed.vote", "cutoff"
        ).join(term_counts, "term")
        vote_lists = materialize_as_table(vote_lists)

        n_blocks = _estimate_block_count(vote_lists)
        block_id = hash_block_id("post_id", n_blocks)
        block_votes = join_dimension(
            post_terms.select(block_id, "term").distinct(),
            vote_lists.drop("n_uses"),
            "term",
        )
        cogroup_inputs = (
            partition_by_block(df, n_blocks)
            for df in (posts.select("*", block_id), block_votes)
        )
        schema = f"post_id {posts.dtypes[0][1]}, terms array<string>, contenders array<string>"
        return map_cogrouped_blocks(
            *cogroup_inputs,
            partial(_count, max(depth // _DEPTH_PER_CANDIDATE, 1)),
            schema,
        )

    def _winners(self, candidates: DataFrame) -> DataFrame:
        unambiguous = candidates.where("size(contenders) = 1").selectExpr(
            "post_id", "contenders[0]"
        )
        candidate_pairs = candidates.select(
            "post_id", "terms", explode("contenders").alias("handle")
        )
        candidate_terms = candidate_pairs.select(
            "post_id", "handle", explode("terms").alias("term")
        )
        scores = join_dimension(
            candidate_terms, self.votes, ["term", "handle"]
        ).groupBy("post_id", "handle")
        scores = scores.agg(round_score(F.sum("vote")).alias("votes"))
        top_candidates = top_k(scores, ["post_id"], [desc("votes"), "handle"], 1)
        return unambiguous.union(top_candidates.select("post_id", "handle")).toDF(
            "post_id", "winner"
        )


def _estimate_block_count(lists: DataFrame) -> int:
    """Estimate the number of blocks needed to stay within ``_VOTES_PER_BLOCK``.

    A term's vote list is replicated to every block that uses it, so rare terms contribute less
    per block as the block count grows.
    """
    parallelism = lists.sparkSession.sparkContext.defaultParallelism
    block_counts = [parallelism << exponent for exponent in range(16)]
    block_sizes = lists.selectExpr(
        *(f"sum(size(vote) * least(n_uses / {n}, 1))" for n in block_counts)
    )
    valid_counts = (
        n
        for n, size in zip(block_counts, block_sizes.first())
        if (size or 0) <= _VOTES_PER_BLOCK
    )
    return next(valid_counts, block_counts[-1])


def _count(
    max_candidates: int, posts: pa.RecordBatch, lists: pa.RecordBatch
) -> Columns:
    """Select candidate authors for a block of posts, omitting posts with no votes."""
    posts = posts.sort_by("post_id")
    post_ids = posts["post_id"].dictionary_encode("encode")
    terms = posts["terms"].flatten()
    post_idx = post_ids.indices.to_numpy()[
        posts["terms"].value_parent_indices().to_numpy()
    ]
    term_idx = pc.index_in(terms, lists["term"])
    post_idx = post_idx[np.asarray(term_idx.is_valid())]
    term_idx = term_idx.drop_null().to_numpy()
    post_offsets = ragged.run_offsets(post_idx)
    post_ids = post_ids.dictionary.take(post_idx[post_offsets[:-1]])
    n_terms = np.diff(post_offsets)
    post_idx = ragged.owners(n_terms)

    handles = lists["handle"].flatten().unique().sort()
    author_idx = pc.index_in(lists["handle"].flatten(), handles).to_numpy()
    (list_sizes, votes), cutoffs = (
        ragged.from_lists(lists["vote"]),
        lists["cutoff"].to_numpy(),
    )
    list_offsets = ragged.lengths_to_offsets(list_sizes)
    cutoff_sums = np.bincount(post_idx, cutoffs[term_idx])

    candidate_keys = [np.zeros(0, np.int64)]
    for batch in slice_by_cost(
        np.bincount(post_idx, list_sizes[term_idx]), _VOTES_PER_BATCH
    ):
        term_slice = slice(post_offsets[batch.start], post_offsets[batch.stop])
        n_votes = list_sizes[term_idx[term_slice]]
        vote_idx = ragged.concat_ranges(list_offsets[term_idx[term_slice]], n_votes)
        pair_keys = (
            np.repeat(post_idx[term_slice] * len(handles), n_votes)
            + author_idx[vote_idx]
        )
        unique_keys, group_idx = np.unique(pair_keys, return_inverse=True)
        lower_bounds = np.bincount(group_idx, votes[vote_idx])
        margins = lower_bounds - np.bincount(
            group_idx, np.repeat(cutoffs[term_idx[term_slice]], n_votes)
        )
        candidate_keys.append(
            unique_keys[
                _compute_candidate_mask(
                    unique_keys // len(handles), lower_bounds, margins, cutoff_sums
                )
            ]
        )
    candidate_posts, candidate_authors = np.divmod(
        np.concatenate(candidate_keys), max(len(handles), 1)
    )

    n_candidates = np.bincount(candidate_posts, minlength=len(post_ids))
    n_candidates[n_candidates > max_candidates] = 0
    is_unresolved = n_candidates == 0
    needs_terms = n_candidates != 1
    terms = lists["term"].take(term_idx[needs_terms[post_idx]])
    candidate_arrays = ragged.lengths_to_offsets(n_candidates), handles.take(
        candidate_authors[~is_unresolved[candidate_posts]]
    )
    return {
        "post_id": post_ids,
        "terms": ragged.to_lists(
            ragged.lengths_to_offsets(n_terms * needs_terms), terms
        ),
        "contenders": pa.ListArray.from_arrays(
            *candidate_arrays, mask=pa.array(is_unresolved)
        ),
    }


def _compute_candidate_mask(
    posts: np.ndarray,
    lower_bounds: np.ndarray,
    margins: np.ndarray,
    cutoff_sums: np.ndarray,
) -> np.ndarray:
    """Return a mask of the (post, author) pairs that can still rank first.

    Pairs must be sorted by post and handle. None are selected for a post if an author outside
    the truncated vote lists could rank first.
    """
    post_offsets = ragged.run_offsets(posts)
    best_scores = np.repeat(
        np.maximum.reduceat(lower_bounds, post_offsets[:-1]), np.diff(post_offsets)
    )
    cutoffs = cutoff_sums[posts]
    # An author's upper bound is their margin over the cutoffs plus the sum of all cutoffs.
    is_candidate = (
        (margins + cutoffs >= best_scores - 2e-9)
        & (best_scores > cutoffs + 2e-9)
        & (cutoffs > 0)
    )
    is_best = lower_bounds.round(SCORE_DECIMALS) == best_scores.round(SCORE_DECIMALS)
    exact_best_idx = np.flatnonzero(is_best & (cutoffs == 0))
    is_candidate[exact_best_idx[ragged.run_offsets(posts[exact_best_idx])[:-1]]] = True
    return is_candidate


def accuracy_by_author(predictions: DataFrame) -> DataFrame:
    """Return prediction accuracy per ``handle``, with overall accuracy in the null-handle row."""
    is_correct = (
        (col("predicted_handle") == col("handle")).cast("int").alias("is_right")
    )
    return (
        predictions.select("handle", is_correct)
        .rollup("handle")
        .agg(count("*").alias("n_posts"), avg("is_right").alias("accuracy"))
    )


def _explode_distinct_terms(preprocessor: TextPreprocessor) -> Column:
    return explode(array_distinct(preprocessor.terms("text"))).alias("term")
