"""Queries that incrementally update stored tables, by batch merge of the feed or by streaming.

Each streaming query processes all available input, then returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.jobs.feed_tables import (
    EngagementTable,
    IdfTable,
    PhraseCountTable,
    PostTable,
    TopPostTable,
)
from phrasemill.jobs.linked_posts import MessageClusterTable, SimilarPairTable
from phrasemill.models.naive_bayes import NaiveBayes
from phrasemill.reports.review_phrases import labelled_texts
from phrasemill.sources.schemas import (
    POST_FEED_SCHEMA,
    PRODUCT_FEEDBACK_SCHEMA,
    REVIEWS_SCHEMA,
)
from phrasemill.sources.tables import DataFolder
from phrasemill.streaming.posts import RepeatAlerts, TrendingPhrases, start_feed_merge
from phrasemill.streaming.reviews import (
    DailyRatings,
    FeedbackSentiment,
    LivePhraseCounts,
)
from phrasemill.workspace import new_shared_path


def posts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the posts table, upsert the feed's new posts, edits and counts, and return it."""
    data = DataFolder(spark, folder)
    table = PostTable(spark, new_shared_path(spark, "current-posts"))
    table.build(data.table("posts"))
    table.merge(data.table("post_feed"))
    return table.posts()


def phrase_counts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store per-author phrase counts, merge the feed, and return the counts that changed."""
    data = DataFolder(spark, folder)
    table = PhraseCountTable(
        spark, new_shared_path(spark, "phrase-counts"), data.post_text
    )
    table.build(data.posts)
    return table.refresh(data.table("post_feed"))


def idf_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store a global IDF model, merge the feed, and return a before-and-after comparison."""
    data = DataFolder(spark, folder)
    table = IdfTable(spark, new_shared_path(spark, "idf"), data.post_text)
    table.build(data.posts)
    return table.refresh(data.table("post_feed"))


def similar_posts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store similar post pairs, merge the feed using the saved IDF, and return the updated pairs."""
    data = DataFolder(spark, folder)
    table = SimilarPairTable(
        spark, new_shared_path(spark, "similar-pairs"), data.post_text
    )
    table.build(data.posts)
    table.merge(data.table("post_feed"))
    return table.pairs()


def stream_daily_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily review counts and mean ratings from the review stream."""
    reviews = DataFolder(spark, folder).stream("reviews", REVIEWS_SCHEMA)
    job = DailyRatings(spark, new_shared_path(spark, "daily-ratings"))
    job.follow(reviews).awaitTermination()
    return job.days()


def stream_review_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Count phrases in positive and negative reviews from the review stream."""
    data = DataFolder(spark, folder)
    job = LivePhraseCounts(
        spark, new_shared_path(spark, "review-phrases"), data.review_text
    )
    job.follow(data.stream("reviews", REVIEWS_SCHEMA)).awaitTermination()
    return job.counts()


def stream_feedback_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Classify streaming feedback with a saved unigram naive Bayes model trained on the reviews."""
    data = DataFolder(spark, folder)
    model_path = new_shared_path(spark, "word-model")
    NaiveBayes.train(
        labelled_texts(data.reviews).distinct(), data.review_text, 1, model_path
    )
    job = FeedbackSentiment(
        spark, new_shared_path(spark, "feedback-sentiment"), model_path
    )
    job.follow(
        data.stream("product_feedback", PRODUCT_FEEDBACK_SCHEMA)
    ).awaitTermination()
    return job.predictions()


def stream_author_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain per-author engagement metrics from a stream of new posts and count updates."""
    feed = DataFolder(spark, folder).stream("post_feed", POST_FEED_SCHEMA)
    table = EngagementTable(spark, new_shared_path(spark, "engagement"))
    start_feed_merge(table, feed).awaitTermination()
    return table.engagement()


def stream_top_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each author's five most popular posts as engagement counts increase or decrease."""
    feed = DataFolder(spark, folder).stream("post_feed", POST_FEED_SCHEMA)
    table = TopPostTable(spark, new_shared_path(spark, "top-posts"))
    start_feed_merge(table, feed).awaitTermination()
    return table.top_posts()


def stream_trending_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's top ten phrases by distinct post count per one-day sliding window."""
    data = DataFolder(spark, folder)
    job = TrendingPhrases(spark, new_shared_path(spark, "trending"), data.post_text)
    job.follow(data.stream("post_feed", POST_FEED_SCHEMA)).awaitTermination()
    return job.top_phrases()


def stream_similar_post_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each incoming near-duplicate of an archived post, with its best match."""
    data = DataFolder(spark, folder)
    index_path = new_shared_path(spark, "archive-index")
    RepeatAlerts.index_archive(data.posts, data.post_text, index_path)
    job = RepeatAlerts(
        spark, new_shared_path(spark, "alerts"), index_path, data.post_text
    )
    job.follow(data.stream("post_feed", POST_FEED_SCHEMA)).awaitTermination()
    return job.alerts()


def stream_message_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each post's cluster and cluster size from a stream of new and edited posts."""
    data = DataFolder(spark, folder)
    table = MessageClusterTable(
        spark, new_shared_path(spark, "messages"), data.post_text
    )
    table.build(data.posts)
    start_feed_merge(
        table, data.stream("post_feed", POST_FEED_SCHEMA)
    ).awaitTermination()
    return table.clusters()
