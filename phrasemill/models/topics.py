"""Latent Dirichlet allocation (LDA) for posts, and analysis of topics shared between authors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from phrasemill.functions.measures import round_score
from phrasemill.functions.text import TextPreprocessor
from phrasemill.llm import ragged
from phrasemill.llm.tasks import Columns, map_batches
from phrasemill.operators.block_matrix import Block, BlockMatrix
from phrasemill.operators.blocks import slice_by_cost
from phrasemill.operators.joins import join_dimension
from phrasemill.operators.matrix import as_matrix, column_sums, random_values
from phrasemill.operators.ranking import top_k
from phrasemill.operators.relational import where_not_null
from phrasemill.similarity import Corpus
from phrasemill.workspace import cached, loop_state, materialize

# Dirichlet priors: pseudo-counts for each topic in a post and for each word in a topic.
_TOPIC_PRIOR = 0.1
_WORD_PRIOR = 0.02

# A post's topic distribution has converged once no share changes by more than this.
_SHARE_TOLERANCE = 1e-3

_WORDS_PER_BATCH = 1 << 14

# Dropping converged posts copies the arrays, so wait until at most this fraction is still active.
_COMPACTION_THRESHOLD = 0.7


@dataclass(frozen=True)
class Topics:
    """Result of fitting an LDA topic model.

    ``mixes`` has ``post_id, handle, shares``; ``words`` has ``topic, leading_words``.
    """

    mixes: DataFrame
    words: DataFrame
    n_topics: int

    def per_post(self) -> DataFrame:
        """Return ``share`` and ``leading_words`` per post and topic. A post's shares sum to 1."""
        shares = self.mixes.select(
            "post_id", posexplode("shares").alias("topic", "share")
        )
        shares_with_words = shares.join(broadcast(self.words), "topic")
        return shares_with_words.select("post_id", "topic", "share", "leading_words")

    def common_ground(self, min_lift: float = 1.2) -> DataFrame:
        """Return the high-lift topics that each author shares with at least one other author.

        An author qualifies for a topic if its ``share`` of their posts is at least ``min_lift``
        times its share of all authors' posts. ``ally`` is the other qualifying author with the
        highest volume (``n_posts * share``), and ``agreement`` is the overlap of their two topic
        distributions, from 0 to 1. Each author is paired with one ally per topic, which avoids an
        all-pairs join.
        """
        authored_posts = where_not_null(self.mixes, "handle")
        mean_shares = F.array(
            *(avg(col("shares")[topic]) for topic in range(self.n_topics))
        )
        authors = authored_posts.groupBy("handle").agg(
            count("*").alias("n_posts"), mean_shares.alias("mix")
        )
        shares = authors.select("*", posexplode("mix").alias("topic", "share"))
        lift = col("share") / authored_posts.agg(mean_shares).scalar()[col("topic")]
        high_lift_df = materialize(
            shares.withColumn("lift", lift).where(col("lift") >= min_lift)
        )

        by_volume = [round_score(expr("n_posts * share")).desc(), "handle"]
        author_struct = struct("rank", "handle", "share", "mix")
        top_authors = top_k(high_lift_df, ["topic"], by_volume, 2).groupBy("topic")
        topics = (
            top_authors.agg(sort_array(collect_list(author_struct)).alias("leaders"))
            .join(
                high_lift_df.groupBy("topic").agg(count("*").alias("n_authors")),
                "topic",
            )
            .join(self.words, "topic")
            .where("n_authors > 1")
        )
        ally = F.filter("leaders", lambda author: author.handle != col("handle"))[0]
        author_pairs = high_lift_df.join(broadcast(topics), "topic").withColumn(
            "ally", ally
        )
        overlap = zip_with("mix", "ally.mix", lambda a, b: least(a, b))
        return author_pairs.select(
            "handle",
            "topic",
            "leading_words",
            "share",
            "lift",
            "n_authors",
            col("ally.handle").alias("ally"),
            col("ally.share").alias("ally_share"),
            aggregate(overlap, lit(0.0), lambda acc, x: acc + x).alias("agreement"),
        )


def fit_topics(
    posts: DataFrame,
    preprocessor: TextPreprocessor,
    n_topics: int = 12,
    n_words: int = 10,
    tolerance: float = 2e-3,
    seed: int = 0,
) -> Topics:
    """Fit LDA on all words of all posts using smoothed EM (Asuncion et al., 2009).

    Expected word-topic counts are stored in a DataFrame. Each iteration distributes them to all
    posts, infers the topic distributions and recomputes the counts, until the log-likelihood
    improves by less than the relative ``tolerance``. Duplicate posts are inferred once and weighted
    by their count. Only posts with no words fall back to a uniform distribution.
    """
    words = preprocessor.words("text")
    corpus = Corpus.from_terms(
        where_not_null(posts, "text"), "post_id", words, carry=["handle"]
    )
    bags = corpus.distinct_bags().where("size(bag) > 0")
    weights = col("bag.count").cast("array<double>").alias("weights")
    matrix = BlockMatrix.of(
        bags.select("vector_id", "copies", expr("bag.term terms"), weights)
    )

    with cached(matrix.rows), loop_state() as save_state:
        uniform_count = col("total") / n_topics
        noise = random_values("term", n_topics, seed)
        initial_counts = transform(noise, lambda x: uniform_count * (1 + x / 2))
        counts = save_state(
            matrix.holders.select("term", initial_counts.alias("values"))
        )
        totals, vocab_size, log_likelihood = (
            column_sums(counts, n_topics),
            counts.count(),
            -np.inf,
        )
        while vocab_size:
            inference = _TopicInference(totals + _WORD_PRIOR * vocab_size)
            # The extra column holds each word's contribution to the log-likelihood.
            updated_counts = save_state(
                matrix.per_term(inference.recount, n_topics + 1, counts)
            )
            counts = updated_counts.withColumn("values", F.slice("values", 1, n_topics))
            sums = column_sums(updated_counts, n_topics + 1)
            totals, improvement, log_likelihood = (
                sums[:-1],
                sums[-1] - log_likelihood,
                sums[-1],
            )
            if improvement <= tolerance * abs(log_likelihood):
                break

        inferred = matrix.per_row(
            _TopicInference(totals + _WORD_PRIOR * vocab_size).mixes, counts
        )
        shares = coalesce("values", array_repeat(lit(1 / n_topics), n_topics)).alias(
            "shares"
        )
        post_topics = join_dimension(
            corpus.members(), inferred.drop("copies"), "vector_id", "left"
        )
        post_topics = post_topics.select(col("id").alias("post_id"), "handle", shares)
        return Topics(
            materialize(post_topics),
            materialize(_top_words_per_topic(counts, n_topics, n_words)),
            n_topics,
        )


def _top_words_per_topic(counts: DataFrame, n_topics: int, n_words: int) -> DataFrame:
    def select_candidates(batch: pa.RecordBatch) -> Columns:
        values = as_matrix(batch["values"], n_topics)
        thresholds = np.sort(values, axis=0)[-n_words:][0]
        # Allow a small margin to keep words that tie after rounding.
        filtered = batch.filter((values >= thresholds - 1e-5).any(axis=1))
        return dict(zip(filtered.column_names, filtered.columns))

    candidates = map_batches(
        counts, select_candidates, "term string, values array<double>"
    )
    weights = candidates.select("term", posexplode("values").alias("topic", "weight"))
    top_words = top_k(
        weights, ["topic"], [F.round("weight", 6).desc(), "term"], n_words
    )
    sorted_words = sort_array(collect_list(struct("rank", "term")))["term"]
    topics = counts.sparkSession.range(n_topics).selectExpr("int(id) AS topic")
    words_by_topic = topics.join(top_words, "topic", "left").groupBy("topic")
    return words_by_topic.agg(concat_ws(" ", sorted_words).alias("leading_words"))


@dataclass(frozen=True)
class _TopicInference:
    """Executor-side inference for a block of posts, given word-topic counts and topic sizes."""

    topic_sizes: np.ndarray

    def mixes(self, block: Block) -> np.ndarray:
        vocab_probs = (
            block.by_term(len(self.topic_sizes)) + _WORD_PRIOR
        ) / self.topic_sizes
        shares = np.empty((len(block.ids), len(self.topic_sizes)))
        for post_idx, word_idx in _batch_by_length(block.sizes):
            shares[post_idx] = _infer_topic_shares(
                block.weights[word_idx],
                _gather_term_values(vocab_probs, block.columns[word_idx]),
            ).T
        return shares

    def recount(self, block: Block) -> np.ndarray:
        counts = block.by_term(len(self.topic_sizes))
        totals = counts.sum(axis=1)
        vocab_probs = (counts + _WORD_PRIOR) / self.topic_sizes
        mean_probs = vocab_probs.mean(axis=1)
        sums = np.zeros((counts.shape[1] + 1, len(counts)))
        for post_idx, word_idx in _batch_by_length(block.sizes):
            word_counts = block.weights[word_idx]
            columns = block.columns[word_idx]
            word_probs = _gather_term_values(vocab_probs, columns)
            weighted_counts = word_counts * block.copies[post_idx]
            # Discount each word by the fraction of its count that comes from this post. Otherwise
            # rare words would lock each post into its randomly initialised topic.
            self_fraction = np.minimum(weighted_counts / totals[columns], 1)
            adjusted_probs = (1 - self_fraction)[:, None] * word_probs
            adjusted_probs += (self_fraction * mean_probs[columns])[:, None]
            shares = _infer_topic_shares(word_counts, adjusted_probs)
            scales = weighted_counts / _mixture_probabilities(adjusted_probs, shares)
            for topic, share in enumerate(shares):
                expected_counts = scales * share * adjusted_probs[:, topic]
                np.add.at(sums[topic], columns.ravel(), expected_counts.ravel())
            log_likelihoods = weighted_counts * np.log(
                _mixture_probabilities(word_probs, shares)
            )
            np.add.at(sums[-1], columns.ravel(), log_likelihoods.ravel())
        return sums.T


def _batch_by_length(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield post indices and word indices (a column per post) for batches of equal-length posts."""
    offsets = ragged.lengths_to_offsets(sizes)
    size_order = np.argsort(sizes, kind="stable")
    for start, end in pairwise(ragged.run_offsets(sizes[size_order])):
        bucket = size_order[start:end]
        for batch in slice_by_cost(sizes[bucket], _WORDS_PER_BATCH):
            yield bucket[batch], offsets[bucket[batch]] + np.arange(sizes[bucket[0]])[
                :, None
            ]


def _gather_term_values(term_values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Gather values into a (word, topic, post) array. Posts go last for long NumPy inner loops."""
    return np.ascontiguousarray(term_values.take(columns, axis=0).transpose(0, 2, 1))


def _infer_topic_shares(word_counts: np.ndarray, word_probs: np.ndarray) -> np.ndarray:
    """Infer topic shares, one column per post, from the per-topic word probabilities."""
    _, n_topics, n_posts = word_probs.shape
    final_shares = np.empty((n_topics, n_posts))
    shares = np.full((n_topics, n_posts), 1 / n_topics)
    post_idx = np.arange(n_posts)
    is_active = np.ones(n_posts, bool)
    while len(post_idx):
        previous = shares
        shares = np.einsum(
            "wp,wtp->tp",
            word_counts / _mixture_probabilities(word_probs, shares),
            word_probs,
        )
        shares *= previous
        shares += _TOPIC_PRIOR
        shares /= shares.sum(axis=0)
        converged = np.flatnonzero(
            is_active & ~(np.abs(shares - previous) > _SHARE_TOLERANCE).any(axis=0)
        )
        final_shares[:, post_idx[converged]], is_active[converged] = (
            shares[:, converged],
            False,
        )
        if np.count_nonzero(is_active) <= _COMPACTION_THRESHOLD * len(post_idx):
            active_idx, state = np.flatnonzero(is_active), (
                post_idx,
                is_active,
                word_counts,
                word_probs,
                shares,
            )
            post_idx, is_active, word_counts, word_probs, shares = (
                array.take(active_idx, axis=-1) for array in state
            )
    return final_shares


def _mixture_probabilities(word_probs: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return each word's probability under its post's topic distribution."""
    return np.einsum("wtp,tp->wp", word_probs, shares)
