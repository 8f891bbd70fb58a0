"""Queries on authors' posts, engagement and phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.operators.phrases import with_text_stages
from phrasemill.operators.ranking import number_within_groups
from phrasemill.operators.relational import prepend_constant_column, union_all
from phrasemill.reports import engagement, post_phrases
from phrasemill.reports.slogans import find_slogans
from phrasemill.sources.schemas import POST_COLUMNS
from phrasemill.sources.tables import DataFolder, cache_table, run_sql

AUTHOR_POSTS_QUERY = """
    SELECT post_id, handle, text AS post, time AS posted,
           CAST(favorite_count AS BIGINT) + retweet_count AS popularity
    FROM post_archive
    WHERE handle = :author
"""


def author_posts_by_sql(
    spark: SparkSession,
    folder: str,
    author: str | None = None,
    query: str = AUTHOR_POSTS_QUERY,
) -> DataFrame:
    """Query one author's posts with Spark SQL, defaulting to the most active author.

    The ``post_archive`` view stays cached for follow-up queries. Its partitions are
    sorted by handle, so that a query for one author skips most of the cached batches.
    """
    posts = cache_table(
        DataFolder(spark, folder).table("posts").sortWithinPartitions("handle")
    )
    if author is None:
        author = engagement.find_most_active_author(posts)
    return run_sql(spark, query, {"post_archive": posts}, {"author": author})


def posts_tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union the archive and the feed, tagging each row with its ``origin``."""
    data = DataFolder(spark, folder)
    archive = prepend_constant_column(data.table("posts"), "origin", "archive")
    feed = prepend_constant_column(data.table("post_feed"), "origin", "feed")
    return union_all(archive, feed).select("origin", "fetched_at", *POST_COLUMNS)


def post_dense_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive row numbers to posts, both per author and globally."""
    posts = DataFolder(spark, folder).table("posts").select("post_id", "handle")
    numbered = number_within_groups(
        posts, "handle", ["post_id"], "author_row", "overall_row"
    )
    return numbered.select("post_id", "handle", "author_row", "overall_row")


def author_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's mean reposts, mean favourites and number of original posts."""
    return engagement.summary(DataFolder(spark, folder).table("posts"))


def author_weekly_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's weekly engagement, with a running total of original posts."""
    return engagement.summarize_by_week(DataFolder(spark, folder).table("posts"))


def author_top_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's five most popular posts."""
    return engagement.top_posts(DataFolder(spark, folder).table("posts"))


def approx_popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of popularity for each author."""
    return engagement.popularity_quantiles(DataFolder(spark, folder).table("posts"))


def post_tokens_and_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's preprocessing stages: clean text, tokens, terms and phrases."""
    data = DataFolder(spark, folder)
    texts = data.posts.select("post_id", "text")
    return with_text_stages(texts, "text", data.post_text).drop("text")


def author_top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's ten most frequent trigrams."""
    data = DataFolder(spark, folder)
    return post_phrases.top_by_author(data.posts, data.post_text)


def author_distinctive_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's ten most distinctive phrases, ranked by TF-IDF across authors."""
    data = DataFolder(spark, folder)
    return post_phrases.find_distinctive_phrases(data.posts, data.post_text)


def phrases_shared_by_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Find phrases in multiple authors' original posts, with the top author for each phrase."""
    data = DataFolder(spark, folder)
    return post_phrases.shared(data.posts, data.post_text)


def phrase_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recurring phrase's engagement lift relative to its author's average."""
    data = DataFolder(spark, folder)
    return post_phrases.compute_phrase_engagement(data.posts, data.post_text)


def rising_phrases_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top twenty phrases by week-over-week increase in post count."""
    data = DataFolder(spark, folder)
    return post_phrases.find_rising_phrases(data.posts, data.post_text)


def approx_author_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct word and phrase counts, per author and overall."""
    data = DataFolder(spark, folder)
    return post_phrases.estimate_vocabulary_sizes(data.posts, data.post_text)


def author_nearest_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each author's three nearest neighbours by vocabulary similarity."""
    data = DataFolder(spark, folder)
    return post_phrases.find_nearest_authors(data.posts, data.post_text)


def author_slogans(spark: SparkSession, folder: str, min_posts: int = 3) -> DataFrame:
    """Find each author's slogans (maximal recurring phrases)."""
    data = DataFolder(spark, folder)
    return find_slogans(data.posts, data.post_text, min_posts)
