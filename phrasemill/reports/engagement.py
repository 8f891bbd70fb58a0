"""Engagement metrics per author. Handle matching is case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, percentile_approx

from phrasemill.functions.measures import parse_post_timestamp, week_start
from phrasemill.operators.ranking import sort_descending, top_k
from phrasemill.operators.relational import (
    filter_original_posts,
    where_not_null,
    with_popularity,
)

TOP_POSTS = 5


def summary(posts: DataFrame, by: Sequence[str] = ("handle",)) -> DataFrame:
    """Compute mean reposts, mean favourites and post count per group, for original posts only."""
    return (
        filter_original_posts(posts)
        .groupBy(*by)
        .agg(
            avg("retweet_count").alias("avg_retweets"),
            avg("favorite_count").alias("avg_favorites"),
            count("*").alias("n_posts"),
        )
    )


def summarize_by_week(posts: DataFrame) -> DataFrame:
    """Summarize engagement per author and week, with a running total of posts.

    The running total is computed over weekly aggregates, so window partitions stay small even
    for the most active author.
    """
    posts_with_week = where_not_null(
        posts.withColumn("week_start", week_start(parse_post_timestamp())), "handle"
    )
    weekly_summary = summary(
        where_not_null(posts_with_week, "week_start"), ["handle", "week_start"]
    )
    running_total = F.sum("n_posts").over(
        Window.partitionBy("handle").orderBy("week_start")
    )
    columns = ["handle", "week_start", "n_posts", "avg_retweets", "avg_favorites"]
    return weekly_summary.select(*columns, running_total.alias("posts_to_date"))


def top_posts(posts: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    """Return each author's ``k`` most popular posts, including reposts."""
    return top_k_by_popularity(with_popularity(posts), k)


def top_k_by_popularity(scored_posts: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    """Return each author's top ``k`` posts by precomputed ``popularity``, with nulls last."""
    ranked_posts = top_k(
        where_not_null(scored_posts, "handle"),
        ["handle"],
        [desc("popularity"), "post_id"],
        k,
    )
    return ranked_posts.select("handle", "rank", "post_id", "text", "popularity")


def popularity_quantiles(
    posts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    relative_error: float = 2e-4,
) -> DataFrame:
    """Compute approximate popularity percentiles of each author's original posts.

    The columns are named ``p50``, ``p90`` and so on. Percentiles are far less sensitive than the
    mean to outliers such as viral posts.
    """
    scored_posts = where_not_null(
        with_popularity(filter_original_posts(posts)), "handle", "popularity"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        "popularity", probabilities, round(1 / relative_error)
    ).alias("levels")
    author_stats = scored_posts.groupBy("handle").agg(
        count("*").alias("n_posts"), quantiles
    )
    percentile_cols = (
        col("levels")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return author_stats.select("handle", "n_posts", *percentile_cols)


def find_most_active_author(posts: DataFrame) -> str | None:
    """Return the handle with the most posts, breaking ties by ascending code point order."""
    post_counts = where_not_null(posts, "handle").groupBy("handle").count()
    top_author = sort_descending(post_counts, "count", "handle").first()
    return top_author and top_author.handle
