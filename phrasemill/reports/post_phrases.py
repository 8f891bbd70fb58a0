"""Reports on phrase usage in authors' posts. Reposts are included unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    nullif,
    posexplode_outer,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from phrasemill.functions.measures import round_score, parse_post_timestamp, week_start
from phrasemill.functions.text import TextPreprocessor, ngrams
from phrasemill.functions.vectors import inverse_document_frequency
from phrasemill.operators.joins import join_dimension, overall
from phrasemill.operators.phrases import (
    count_phrases,
    explode_distinct_phrases,
    top_k_phrases,
)
from phrasemill.operators.ranking import top_k
from phrasemill.operators.relational import (
    filter_original_posts,
    union_all,
    where_not_null,
    with_popularity,
)
from phrasemill.operators.sketches import distinct_sketch
from phrasemill.operators.tfidf import to_bag_of_words
from phrasemill.similarity.profiles import nearest_profiles
from phrasemill.workspace import materialize


def authored(posts: DataFrame) -> DataFrame:
    """Return the posts with a non-null author and text."""
    return where_not_null(posts, "handle", "text")


def top_by_author(posts: DataFrame, text: TextPreprocessor, k: int = 10) -> DataFrame:
    """Return each author's ``k`` most frequent phrases."""
    counts = count_phrases(authored(posts), text.terms("text"), ["handle"])
    return top_k_phrases(counts, ["handle"], k).select("handle", "rank", "phrase", "n")


def find_distinctive_phrases(
    posts: DataFrame, text: TextPreprocessor, k: int = 10, min_count: int = 2
) -> DataFrame:
    """Return each author's top ``k`` phrases by TF-IDF, treating each author as one document."""
    counts = materialize(count_phrases(authored(posts), text.terms("text"), ["handle"]))
    weighted = _with_author_tfidf(counts, counts).where(col("n") >= min_count)
    ranked = top_k(weighted, ["handle"], [round_score("weight").desc(), "phrase"], k)
    return ranked.select("handle", "rank", "phrase", "n", "n_authors", "weight")


def find_nearest_authors(
    posts: DataFrame, text: TextPreprocessor, k: int = 3
) -> DataFrame:
    """Find each author's ``k`` approximate nearest neighbours by overall vocabulary."""
    counts = materialize(
        count_phrases(authored(posts), text.words("text"), ["handle"], n_words=1)
    )
    weighted = _with_author_tfidf(authored(posts), counts).where(col("weight") > 0)
    term_weights = materialize(
        weighted.select("handle", col("phrase").alias("term"), "weight")
    )
    return nearest_profiles(term_weights, "handle", k)


def shared(posts: DataFrame, text: TextPreprocessor, min_authors: int = 2) -> DataFrame:
    """Return the phrases shared across authors' original posts, with each phrase's top author."""
    bags = to_bag_of_words(
        filter_original_posts(authored(posts)), text.phrases("text"), ["handle"]
    )
    per_post = bags.select("handle", inline("bag").alias("phrase", "n"))
    per_author = per_post.groupBy("phrase", "handle").agg(
        count("*").alias("n_posts"), F.sum("n").alias("n")
    )
    per_phrase = per_author.groupBy("phrase").agg(
        count("*").alias("n_authors"),
        F.sum("n_posts").alias("n_posts"),
        F.sum("n").alias("n"),
        F.min(struct((-col("n")).alias("negated"), "handle")).alias("top"),
    )
    top_author = {"top_handle": col("top.handle"), "top_n": -col("top.negated")}
    return (
        per_phrase.where(col("n_authors") >= min_authors)
        .withColumns(top_author)
        .drop("top")
    )


def compute_phrase_engagement(
    posts: DataFrame, text: TextPreprocessor, min_posts: int = 3
) -> DataFrame:
    """Compute the mean popularity of original posts per author and recurring phrase.

    ``lift`` is the ratio of this mean to the mean over all of the author's original posts.
    """
    originals = where_not_null(
        with_popularity(filter_original_posts(authored(posts))), "popularity"
    )
    post_phrases = explode_distinct_phrases(
        originals, text.terms("text"), ["handle", "popularity"]
    )
    per_phrase = post_phrases.groupBy("handle", "phrase").agg(
        count("*").alias("n_posts"), avg("popularity").alias("avg_popularity")
    )
    baseline = originals.groupBy("handle").agg(avg("popularity").alias("usual"))
    recurring = join_dimension(
        per_phrase.where(col("n_posts") >= min_posts), baseline, "handle"
    )
    return recurring.withColumn("lift", try_divide("avg_popularity", "usual")).drop(
        "usual"
    )


def find_rising_phrases(
    posts: DataFrame, text: TextPreprocessor, k: int = 20
) -> DataFrame:
    """Return each calendar week's top ``k`` phrases by week-over-week increase in post count."""
    dated = where_not_null(
        posts.withColumn("week_start", week_start(parse_post_timestamp())), "week_start"
    )
    post_phrases = explode_distinct_phrases(dated, text.terms("text"), ["week_start"])
    weekly = post_phrases.groupBy("phrase", "week_start").agg(
        count("*").alias("n_posts")
    )

    window = Window.partitionBy("phrase").orderBy("week_start")
    is_consecutive_week = date_add(lag("week_start").over(window), 7) == col(
        "week_start"
    )
    n_before = when(is_consecutive_week, lag("n_posts").over(window)).otherwise(0)
    gains = weekly.withColumn("n_before", n_before).withColumn(
        "gain", expr("n_posts - n_before")
    )
    ranked = top_k_phrases(gains.where("gain > 0"), ["week_start"], k, count="gain")
    return ranked.select("week_start", "rank", "phrase", "n_posts", "n_before")


def estimate_vocabulary_sizes(posts: DataFrame, text: TextPreprocessor) -> DataFrame:
    """Estimate distinct word and phrase counts per author. A null handle marks the grand total."""
    terms = authored(posts).select("handle", text.terms("text").alias("terms"))
    zipped = arrays_zip("terms", ngrams("terms").alias("phrases"))
    items = terms.select("handle", posexplode_outer(zipped).alias("pos", "item"))
    per_author = materialize(
        items.groupBy("handle").agg(
            count_if(zeroifnull("pos") == 0).alias("n_posts"),
            distinct_sketch(nullif("item.terms", lit(""))).alias("n_terms"),
            distinct_sketch("item.phrases").alias("n_phrases"),
        )
    )
    sketch_columns = ("n_terms", "n_phrases")
    grand_total = per_author.agg(
        zeroifnull(F.sum("n_posts")).alias("n_posts"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    estimates = {name: hll_sketch_estimate(name) for name in sketch_columns}
    return union_all(per_author, grand_total).withColumns(estimates)


def _with_author_tfidf(authors: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_authors`` and a TF-IDF ``weight``, with one document per handle in ``authors``."""
    doc_freqs = counts.groupBy("phrase").agg(count("*").alias("n_authors"))
    idf = inverse_document_frequency(
        overall(authors, count_distinct("handle")), "n_authors"
    )
    return join_dimension(counts, doc_freqs, "phrase").withColumn(
        "weight", col("n") * idf
    )
