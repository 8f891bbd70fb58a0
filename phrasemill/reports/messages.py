"""Reports on recurring messages: repetition, author overlap, sources, clusters and centrality.

All reports use the exact similarity join with per-author IDF. They operate on links between
distinct vectors and never enumerate the pairs among duplicate posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from phrasemill.functions.measures import parse_post_timestamp
from phrasemill.functions.text import TextPreprocessor
from phrasemill.operators.graph import page_rank
from phrasemill.operators.joins import join_dimension
from phrasemill.reports.post_phrases import authored
from phrasemill.reports.similar_texts import match_posts
from phrasemill.session import task_count
from phrasemill.similarity import MIN_COSINE, Corpus, Scope
from phrasemill.similarity.components import find_similarity_components
from phrasemill.similarity.earliest import find_earliest_matches
from phrasemill.workspace import materialize, materialize_as_table

_AUTHORS = ("group_a", "group_b")
_AUTHOR_CELLS = 1 << 13
_TASK_LINKS = 500_000


def compute_repetition_rates(
    posts: DataFrame, text: TextPreprocessor, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the number of similar pairs within each author and the share of posts involved."""
    matches = match_posts(posts, text, min_cosine, Scope.WITHIN_GROUPS)
    per_vector = matches.neighbours().groupBy("group", "vector_id", "copies")
    per_author = per_vector.agg(F.sum("n_others").alias("n_similar")).groupBy("group")
    repeat_counts = per_author.agg(
        expr("sum(copies * n_similar) div 2 AS n_pairs"),
        F.sum("copies").alias("n_repeated"),
    )
    post_counts = matches.corpus.documents.groupBy("group").agg(
        count("*").alias("n_posts")
    )
    return (
        post_counts.join(repeat_counts, "group", "left")
        .fillna(0, ["n_pairs", "n_repeated"])
        .withColumn("repeated_share", col("n_repeated") / col("n_posts"))
        .withColumnRenamed("group", "handle")
    )


def compute_author_overlap(
    posts: DataFrame, text: TextPreprocessor, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the pair count, post counts and mean score for each author pair with similar posts."""
    links = match_posts(posts, text, min_cosine, Scope.ACROSS_GROUPS).scores
    is_ordered = col("group_a") < col("group_b")
    canonical_columns = [
        when(is_ordered, col(name + side))
        .otherwise(col(name + other_side))
        .alias(name + side)
        for side, other_side in (("_a", "_b"), ("_b", "_a"))
        for name in ("group", "vector_id", "copies")
    ]
    links = materialize_as_table(links.select(*canonical_columns, "score"))

    # Most author pairs have one or two links, so partial aggregation would not shrink the shuffle.
    # Repartition those once and aggregate locally. Only skewed pairs are aggregated across tasks.
    bucket = pmod(xxhash64(*_AUTHORS), lit(_AUTHOR_CELLS))
    bucket_sizes = dict(links.groupBy(bucket).count().collect())
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > _TASK_LINKS]
    )
    n_partitions = max(
        task_count(posts.sparkSession), sum(bucket_sizes.values()) // _TASK_LINKS
    )
    repartitioned = links.where(~is_skewed).repartition(n_partitions, *_AUTHORS)
    return _aggregate_by_author_pair(repartitioned).union(
        _aggregate_by_author_pair(links.where(is_skewed))
    )


def _aggregate_by_author_pair(links: DataFrame) -> DataFrame:
    endpoints = [
        expr(
            f"struct({is_first} is_first, vector_id_{side} vector_id, copies_{side} copies)"
        )
        for is_first, side in ((True, "a"), (False, "b"))
    ]
    n_pairs = expr("copies_a * copies_b AS n_pairs")
    exploded = links.select(*_AUTHORS, n_pairs, "score", inline(array(*endpoints)))
    per_vector = exploded.groupBy(*_AUTHORS, "is_first", "vector_id", "copies").agg(
        F.sum("n_pairs").alias("n_pairs"), expr("sum(n_pairs * score) AS score_sum")
    )
    is_first = col("is_first")

    def sum_if(column: str, condition: Column = is_first) -> Column:
        return F.sum(when(condition, col(column)))

    totals = per_vector.groupBy(*_AUTHORS).agg(
        sum_if("n_pairs").alias("n_pairs"),
        sum_if("copies").alias("n_posts_a"),
        sum_if("copies", ~is_first).alias("n_posts_b"),
        (sum_if("score_sum") / sum_if("n_pairs")).alias("mean_score"),
    )
    return totals.withColumnsRenamed({"group_a": "handle_a", "group_b": "handle_b"})


def find_earliest_sources(
    posts: DataFrame, text: TextPreprocessor, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Find each post's source, if any: the earliest similar post by another author to precede it.

    Posts without a valid timestamp contribute to the IDF but are excluded from matching.
    """
    epoch_seconds = unix_seconds(parse_post_timestamp()).alias("second")
    corpus = Corpus.from_terms(
        authored(posts), "post_id", text.terms("text"), "handle", [epoch_seconds]
    )
    timestamped = materialize(corpus.members().where(isnotnull("second")))
    sort_key = struct("second", "id")
    time_ranges = timestamped.groupBy("vector_id").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    vectors = materialize(corpus.vectors(corpus.fit_idf(), rarest_first=True))
    sources = find_earliest_matches(vectors, time_ranges, min_cosine)
    matched_posts = join_dimension(timestamped, sources, "vector_id").selectExpr(
        "id AS post_id",
        "`group` AS handle",
        "match.first.id AS source_id",
        "match.group AS source_handle",
        "second - match.first.second AS lag_seconds",
        "match.score",
    )
    return matched_posts.where("lag_seconds > 0")


def clusters(
    posts: DataFrame, text: TextPreprocessor, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Cluster similar posts into connected components, each identified by its lowest post id."""
    corpus = Corpus.from_terms(authored(posts), "post_id", text.terms("text"), "handle")
    labels = find_similarity_components(
        corpus.vectors(corpus.fit_idf(), rarest_first=True), min_cosine
    )

    # Posts without a vector form singleton clusters, as they do not even match their duplicates.
    labelled = join_dimension(corpus.members(), labels, "vector_id", "left")
    labelled = labelled.select(
        "id", "group", coalesce("component", "id").alias("component")
    )
    labelled = materialize(labelled)
    cluster_stats = labelled.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        count("*").alias("n_posts"),
        count_distinct("group").alias("n_authors"),
    )
    enriched = join_dimension(labelled, cluster_stats, "component")
    return enriched.select(
        col("id").alias("post_id"), "cluster_id", "n_posts", "n_authors"
    )


def centrality(
    posts: DataFrame,
    text: TextPreprocessor,
    min_cosine: float = MIN_COSINE,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each post's PageRank in the similarity graph, with cosine scores as edge weights.

    Ranks average 1 within a cluster and are highest for its most representative wording.
    """
    matches = match_posts(posts, text, min_cosine)
    edges = materialize(
        matches.neighbours().selectExpr(
            "vector_id AS node",
            "other_id AS source",
            "n_others",
            "n_others * score AS pull",
        )
    )
    degrees = edges.groupBy("node").agg(
        F.sum("n_others").alias("n_similar"), F.sum("pull").alias("strength")
    )
    transitions = join_dimension(
        edges, degrees.selectExpr("node AS source", "strength"), "source"
    )
    ranks = page_rank(
        transitions.withColumn("share", col("pull") / col("strength")), damping
    )
    per_vector = ranks.join(degrees, "node").withColumnRenamed("node", "vector_id")
    ranked = join_dimension(matches.corpus.members(), per_vector, "vector_id")
    return ranked.selectExpr("id AS post_id", "n_similar", "rank AS centrality")
