"""Find each author's closed frequent n-grams (slogans) without enumerating every n-gram.

A slogan can only end at a branching point, where its occurrences continue differently. Starting
from the shortest frequent n-grams, each pass extends them with a smaller step size and keeps those
that are still frequent and branch within the next step. The number of passes is therefore
logarithmic in the length of the longest post.

N-grams are shuffled as a hash and a text offset. Occurrences are counted, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from phrasemill.functions.text import DEFAULT_NGRAM_SIZE, TextPreprocessor
from phrasemill.operators.joins import join_dimension
from phrasemill.reports.post_phrases import authored
from phrasemill.workspace import materialize_as_table

_STEPS_PER_PASS = 16


def find_slogans(
    posts: DataFrame,
    preprocessor: TextPreprocessor,
    min_posts: int = 3,
    min_terms: int = DEFAULT_NGRAM_SIZE,
) -> DataFrame:
    """Return n-grams of at least ``min_terms`` terms found in ``min_posts`` or more of an author's posts.

    An n-gram is excluded if a longer one containing it occurs in the same number of posts. The
    output columns are ``handle, slogan, n_terms, n_posts`` and the smallest ``example_post_id``.
    """
    grouped_posts = authored(posts).groupBy(
        "handle", preprocessor.terms("text").alias("terms")
    )
    texts = materialize_as_table(
        grouped_posts.agg(
            F.min("post_id").alias("post_id"), F.count("*").alias("copies")
        )
    )
    max_length = texts.agg(F.max(size("terms"))).first()[0] or 0
    step = 1
    while step < max_length:
        step *= _STEPS_PER_PASS

    start_offsets = explode(sequence(lit(0), size("terms") - min_terms)).alias("start")
    seeds = texts.where(size("terms") >= min_terms).select(
        "*", start_offsets, lit(0).alias("length"), col("handle").alias("run")
    )
    ngrams = _extend_branching_ngrams(
        seeds.withColumn("added", lit(min_terms)), step, min_posts
    )
    while step > 1:
        max_extension = least(_remaining_term_count(), lit(step - 1))
        step //= _STEPS_PER_PASS
        extension_length = explode(sequence(lit(0), max_extension, lit(step)))
        candidates = _with_terms(ngrams, texts).withColumn("added", extension_length)
        ngrams = _extend_branching_ngrams(candidates, step, min_posts)

    slogan_text = array_join(F.slice("terms", col("start") + 1, "length"), " ")
    return join_dimension(
        _filter_closed_ngrams(ngrams, texts), texts, "post_id"
    ).select(
        "handle",
        slogan_text.alias("slogan"),
        col("length").alias("n_terms"),
        "n_posts",
        col("post_id").alias("example_post_id"),
    )


def _extend_branching_ngrams(ngrams: DataFrame, step: int, min_posts: int) -> DataFrame:
    """Extend occurrences by ``added`` terms; keep frequent n-grams that branch within ``step``."""
    extension = _next_terms(col("added"))
    hashes = (
        xxhash64(lit(salt), "run", "added", extension).alias(salt) for salt in "ab"
    )
    extended = ngrams.withColumns(
        {"run": struct(*hashes), "length": expr("length + added")}
    )
    lookahead = when(
        _remaining_term_count() >= step, xxhash64(_next_terms(lit(step)))
    ).alias("ahead")
    occurrences = materialize_as_table(
        extended.select("run", "post_id", "copies", "start", "length", lookahead)
    )
    per_text = occurrences.groupBy("run", "post_id", "copies").agg(
        F.min("ahead").alias("low"),
        F.max("ahead").alias("high"),
        bool_or(isnull("ahead")).alias("ends"),
    )
    is_branching = bool_or("ends") | (F.min("low") < F.max("high"))
    flagged = per_text.groupBy("run").agg(
        (is_branching & (F.sum("copies") >= min_posts)).alias("keep")
    )
    return join_dimension(
        occurrences.drop("ahead"), flagged.where("keep"), "run", "semi"
    )


def _filter_closed_ngrams(ngrams: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each n-gram whose one-term extensions all occur in fewer posts."""
    start = col("start")
    end = col("start") + col("length")
    adjacent_terms = {
        "none": lit(""),
        "before": get("terms", start - 1),
        "after": get("terms", end),
    }
    term_by_side = map_from_arrays(
        lit(list(adjacent_terms)), array(*adjacent_terms.values())
    )
    extended = _with_terms(ngrams, texts).select(
        *ngrams.columns, explode(term_by_side).alias("side", "term")
    )
    counts = _count_posts(
        extended.where("term IS NOT NULL"), ["run", "length", "side", "term"]
    )
    max_extension_posts = F.max(
        when(col("side") != "none", col("n_posts")).otherwise(0)
    ).alias("rival")
    ngram_stats = counts.groupBy("run", "length").agg(
        F.max("n_posts").alias("n_posts"),
        F.min("place").alias("place"),
        max_extension_posts,
    )
    return ngram_stats.where("rival < n_posts").select("place.*", "length", "n_posts")


def _count_posts(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_text = occurrences.groupBy(*keys, "post_id", "copies").agg(
        F.min("start").alias("start")
    )
    return per_text.groupBy(*keys).agg(
        F.sum("copies").alias("n_posts"),
        F.min(struct("post_id", "start")).alias("place"),
    )


def _with_terms(ngrams: DataFrame, texts: DataFrame) -> DataFrame:
    return join_dimension(ngrams, texts.select("post_id", "terms"), "post_id")


def _remaining_term_count() -> Column:
    return size("terms") - col("start") - col("length")


def _next_terms(count: Column) -> Column:
    return F.slice("terms", col("start") + col("length") + 1, count)
