"""Text features: hashed term counts, TF-IDF vectors, keywords, search scores and signatures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from phrasemill.functions.expressions import array_literal
from phrasemill.functions.measures import round_score
from phrasemill.functions.text import TextPreprocessor
from phrasemill.functions.vectors import sparse_vector, unpack_vector
from phrasemill.operators.joins import broadcast_if_small, join_dimension
from phrasemill.operators.ranking import number_within_groups, top_k
from phrasemill.operators.relational import where_not_null
from phrasemill.operators.tfidf import (
    HASH_BUCKETS,
    IdfModel,
    hashing_tf,
    to_bag_of_words,
)
from phrasemill.operators.versions import get_latest_versions
from phrasemill.reports.post_phrases import authored
from phrasemill.similarity.signatures import SIGNATURE_BITS, signatures
from phrasemill.sources.schemas import FETCH_ORDER
from phrasemill.workspace import materialize

VECTOR_SIZES = (1 << 14, 1 << 16, 1 << 18, 1 << 20, 1 << 22)


def hashed_review_counts(
    reviews: DataFrame, text: TextPreprocessor, n_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Return the hash ``buckets`` (ascending) and their ``counts`` for each distinct review."""
    deduplicated = (
        where_not_null(reviews, "review").select("review_id", "review").distinct()
    )
    buckets, counts = unpack_vector("vector")
    return hashing_tf(deduplicated, text.terms("review"), "vector", n_buckets).select(
        "review_id", buckets.alias("buckets"), counts.cast("array<int>").alias("counts")
    )


def count_hash_collisions(
    posts: DataFrame, text: TextPreprocessor, sizes: Sequence[int] = VECTOR_SIZES
) -> DataFrame:
    """Count the distinct terms that collide at each vector size. Sizes must be powers of two.

    Terms are hashed once at the largest size, then reduced modulo each smaller size.
    """
    if any(size.bit_count() != 1 for size in sizes):
        raise ValueError(f"Vector sizes must be powers of two, not {list(sizes)}.")
    terms = posts.select(explode(text.terms("text")).alias("term")).distinct()
    hashed = hashing_tf(terms, array("term"), "vector", max(sizes))
    buckets = hashed.select(
        unpack_vector("vector")[0][0].alias("bucket"), lit(1).alias("n")
    )
    # Add a zero-count row so that every size appears in the output even if there are no terms.
    buckets = buckets.union(posts.sparkSession.sql("SELECT 0, 0"))

    buckets_by_size = buckets.withColumn(
        "n_buckets", explode(array_literal(sizes, "int"))
    )
    grouped = buckets_by_size.groupBy("n_buckets", col("bucket") % col("n_buckets"))
    load = col("load")
    return (
        grouped.agg(F.sum("n").alias("load"))
        .groupBy("n_buckets")
        .agg(
            F.sum(load).alias("n_terms"),
            count_if(load > 0).alias("n_used"),
            F.sum(when(load > 1, load).otherwise(0)).alias("n_colliding"),
            F.max(load).alias("max_load"),
        )
    )


def author_idf(posts: DataFrame, text: TextPreprocessor) -> IdfModel:
    """Fit a per-author IDF model on unhashed terms."""
    return IdfModel.fit(
        to_bag_of_words(authored(posts), text.terms("text"), ["handle"]), ["handle"]
    )


def new_post_weights(
    feed: DataFrame, posts: DataFrame, model: IdfModel, text: TextPreprocessor
) -> DataFrame:
    """Compute term weights for the feed posts not yet in ``posts``, using a fitted model."""
    latest = get_latest_versions(feed, "post_id", FETCH_ORDER)
    new_posts = authored(latest).join(posts.select("post_id"), "post_id", "anti")
    weighted = model.weigh(
        to_bag_of_words(new_posts, text.terms("text"), ["post_id", "handle"])
    )
    is_known = (col("doc_freq") > 0).alias("is_known")
    return weighted.select("post_id", "handle", "term", "weight", is_known)


def build_feature_vectors(
    posts: DataFrame, text: TextPreprocessor, n_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Build a Spark ML ``features`` vector for each post, using hashed TF-IDF fitted per author.

    ``row_id`` is the zero-based row index in the author's matrix, ordered by ``post_id``.
    ``overall_row`` is the row index in the combined matrix of all authors.
    """
    valid_posts = authored(posts).select("handle", "post_id", "text", "time")

    def with_bags(numbered: DataFrame) -> DataFrame:
        return to_bag_of_words(
            numbered, text.terms("text"), numbered.columns, n_buckets
        )

    order_by = valid_posts.columns[1:]
    rows = number_within_groups(
        valid_posts, "handle", order_by, "row_id", "overall_row", with_bags
    )
    bags = rows.select("overall_row", "handle", "bag")
    entries = sort_array(collect_list(struct("term", "weight"))).alias("cells")
    row_entries = (
        IdfModel.fit(bags, ["handle"]).weigh(bags).groupBy("overall_row").agg(entries)
    )
    indices_and_values = (
        coalesce(name, array()) for name in ("cells.term", "cells.weight")
    )
    features = sparse_vector(n_buckets, *indices_and_values).alias("features")
    joined = rows.join(row_entries, "overall_row", "left")
    return joined.select("overall_row", "row_id", *valid_posts.columns, features)


def extract_keywords(posts: DataFrame, text: TextPreprocessor, k: int = 3) -> DataFrame:
    """Return each post's top ``k`` words by TF-IDF weight, using a global IDF."""
    bags = materialize(
        to_bag_of_words(where_not_null(posts, "text"), text.terms("text"), ["post_id"])
    )
    candidates = IdfModel.fit(bags).weigh(bags).where("term <> '' AND weight > 0")
    ranked = top_k(candidates, ["post_id"], [round_score("weight").desc(), "term"], k)
    return ranked.select("post_id", "rank", "term", "weight")


def search(
    posts: DataFrame, queries: DataFrame, text: TextPreprocessor, k: int = 10
) -> DataFrame:
    """Return the top ``k`` posts by TF-IDF cosine similarity for each ``(search_id, text)`` query.

    The IDF is fitted on all posts, but full vectors are only computed for posts with a query term.
    """

    def build_bags(df: DataFrame, *columns: str) -> DataFrame:
        return to_bag_of_words(where_not_null(df, "text"), text.terms("text"), columns)

    def compute_norms(weighted: DataFrame, key: str, name: str) -> DataFrame:
        return weighted.groupBy(key).agg(sqrt(F.sum(F.pow("weight", 2))).alias(name))

    bags = materialize(build_bags(posts, "post_id", "handle"))
    idf = IdfModel.fit(bags)
    idf = replace(idf, frequencies=materialize(idf.frequencies))
    query_terms = materialize(
        idf.weigh(build_bags(queries, "search_id")).where("weight > 0")
    )
    query_terms = join_dimension(
        query_terms, compute_norms(query_terms, "search_id", "length"), "search_id"
    )
    query_terms = broadcast_if_small(
        query_terms.selectExpr("search_id", "term", "weight / length AS interest")
    )

    post_terms = bags.select("post_id", explode("bag.term").alias("term"))
    hits = bags.join(
        join_dimension(post_terms, query_terms.select("term"), "term", "semi"),
        "post_id",
        "semi",
    )
    weighted = materialize(idf.weigh(hits).where("weight > 0").drop("doc_freq"))
    shared_terms = join_dimension(weighted, query_terms, "term").groupBy(
        "search_id", "post_id", "handle"
    )
    dot_products = shared_terms.agg(
        F.sum(col("weight") * col("interest")).alias("product")
    )
    scores = join_dimension(
        dot_products, compute_norms(weighted, "post_id", "length"), "post_id"
    )
    scores = scores.withColumn("score", least(expr("product / length"), lit(1.0)))
    ranked = top_k(scores, ["search_id"], [round_score("score").desc(), "post_id"], k)
    return ranked.select("search_id", "rank", "post_id", "handle", "score")


def compute_bit_signatures(
    posts: DataFrame, text: TextPreprocessor, bits: int = SIGNATURE_BITS, seed: int = 0
) -> DataFrame:
    """Return each post's hyperplane signature under per-author TF-IDF, with the settings used."""
    keys = ["post_id", "handle"]
    bags = materialize(to_bag_of_words(authored(posts), text.terms("text"), keys))
    weighted = IdfModel.fit(bags, ["handle"]).weigh(bags).where("weight > 0")
    signature = col("signature").cast("int" if bits < 32 else "long")
    settings = [lit(bits).alias("bits"), lit(seed).alias("seed")]
    return signatures(weighted, keys, bits, seed).select(*keys, signature, *settings)
