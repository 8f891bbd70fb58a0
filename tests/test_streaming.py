"""Streaming queries match their batch results despite out-of-order input and two restarts."""

import os
import random
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from phrasemill.jobs.feed_tables import EngagementTable, TopPostTable
from phrasemill.jobs.linked_posts import MessageClusterTable
from phrasemill.models.naive_bayes import NaiveBayes
from phrasemill.operators.versions import deduplicate_with_salt
from phrasemill.plans import updates_sql
from phrasemill.reports.review_phrases import labelled_texts
from phrasemill.sources import schemas
from phrasemill.sources.filesystem import HadoopPath
from phrasemill.sources.tables import DataFolder, stream_parquet
from phrasemill.streaming.posts import RepeatAlerts, TrendingPhrases, start_feed_merge
from phrasemill.streaming.reviews import (
    DailyRatings,
    FeedbackSentiment,
    LivePhraseCounts,
)
from tests import odd_tables
from tests.brute_force import clusters_after_feed
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

SCHEMAS = {
    "reviews": schemas.REVIEWS_SCHEMA,
    "post_feed": schemas.POST_FEED_SCHEMA,
    "product_feedback": schemas.PRODUCT_FEEDBACK_SCHEMA,
}


@contextmanager
def stopping(after_publishing):
    """Inject a failure once data files are written, just before or after the commit marker."""
    create_marker = HadoopPath.create_empty_file

    def fail_commit(marker_path):
        if after_publishing:
            create_marker(marker_path)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopPath, "create_empty_file", fail_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


@pytest.fixture(scope="module")
def folder(spark, odd):
    return DataFolder(spark, odd.folder)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Write a table in three out-of-order batches, calling ``start_query(source)`` after each."""
    configure({"spark.sql.shuffle.partitions": "2"})
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batch(table_name, batch_id, rows):
        if table_name != "post_exports":
            odd_tables.write_table(input_dir / f"{batch_id}.parquet", table_name, rows)
            return [input_dir / f"{batch_id}.parquet"]
        for file_id, _, content in rows:
            (input_dir / f"{file_id}.csv").write_bytes(content.encode())
        return [input_dir / f"{row[0]}.csv" for row in rows]

    def stream_table(table_name, start_query):
        def run_query():
            source = str(input_dir)
            if table_name in SCHEMAS:
                source = stream_parquet(spark, source, SCHEMAS[table_name])
            start_query(source).awaitTermination()

        rows = odd_tables.tables()[table_name]
        random.Random(1).shuffle(rows)
        for batch_id in range(2):
            write_batch(table_name, batch_id, rows[batch_id::3])
            with stopping(after_publishing=batch_id == 0):
                run_query()
        for late_file in write_batch(table_name, 2, rows[2::3]):
            os.utime(late_file, (1e9, 1e9))
        run_query()

    return stream_table


def test_daily_ratings(spark, odd, deliver, output):
    deliver("reviews", lambda reviews: DailyRatings(spark, output).follow(reviews))
    daily_ratings = DailyRatings(spark, output).days()
    assert_matches_sql(daily_ratings, updates_sql.STREAM_DAILY_RATINGS, odd.folder)
    assert "RocksDBStateStoreProvider" in Path(output, "_stream/offsets/0").read_text()


def test_review_phrases(spark, odd, folder, deliver, output):
    job = LivePhraseCounts(spark, output, folder.review_text)
    deliver("reviews", job.follow)
    assert job.store.version() == 2
    assert_matches_sql(job.counts(), updates_sql.STREAM_REVIEW_PHRASES, odd.folder)


def test_feedback_sentiment(spark, odd, folder, deliver, output, tmp_path):
    model_path = str(tmp_path / "model")
    NaiveBayes.train(
        labelled_texts(folder.reviews).distinct(), folder.review_text, 1, model_path
    )
    job = FeedbackSentiment(spark, output, model_path)
    deliver("product_feedback", job.follow)
    assert_matches_sql(
        job.predictions(), updates_sql.STREAM_FEEDBACK_SENTIMENT, odd.folder
    )


def test_engagement(spark, odd, deliver, output):
    table = EngagementTable(spark, output, compact_after=2)
    deliver("post_feed", lambda feed: start_feed_merge(table, feed))
    assert_matches_sql(
        table.engagement(), updates_sql.STREAM_AUTHOR_ENGAGEMENT, odd.folder
    )


def test_message_clusters(spark, odd, folder, deliver, output):
    table = MessageClusterTable(spark, output, folder.post_text, compact_after=2)
    table.build(folder.posts)
    deliver("post_feed", lambda feed: start_feed_merge(table, feed))
    assert_same_rows(table.clusters(), clusters_after_feed(odd.tables))


def test_top_posts(spark, odd, deliver, output):
    table = TopPostTable(spark, output)
    deliver("post_feed", lambda feed: start_feed_merge(table, feed))
    assert_matches_sql(table.top_posts(), updates_sql.STREAM_TOP_POSTS, odd.folder)


def test_trending_phrases(spark, odd, folder, deliver, output):
    job = TrendingPhrases(
        spark, output, folder.post_text, compact_after=2, small_bytes=0
    )
    deliver("post_feed", job.follow)
    assert_matches_sql(
        job.top_phrases(), updates_sql.STREAM_TRENDING_PHRASES, odd.folder
    )
    versions = job.store.read("versions")
    assert (
        versions.count()
        == versions.distinct().count()
        < len(odd.tables.rows("post_feed"))
    )
    assert not os.path.exists(f"{output}/_stream/state")


def test_repeat_alerts(spark, odd, folder, deliver, output, tmp_path, monkeypatch):
    index_path = str(tmp_path / "index")
    RepeatAlerts.index_archive(folder.posts, folder.post_text, index_path)
    # Report a large size so the index is pruned for each micro-batch.
    monkeypatch.setattr(HadoopPath, "size", lambda _: 1 << 40)
    job = RepeatAlerts(spark, output, index_path, folder.post_text)
    deliver("post_feed", job.follow)
    assert_matches_sql(job.alerts(), updates_sql.STREAM_SIMILAR_POST_ALERTS, odd.folder)


def test_salted_deduplication_spreads_hot_key_across_tasks(spark, tmp_path, output):
    spark.range(0, 6000, 1, 6).selectExpr("0L AS id").write.parquet(f"{tmp_path}/inbox")
    deduplicated = deduplicate_with_salt(
        stream_parquet(spark, f"{tmp_path}/inbox", "id long"), ["id"]
    )
    writer = deduplicated.writeStream.trigger(availableNow=True)
    writer.start(output, checkpointLocation=f"{tmp_path}/state").awaitTermination()
    assert 1 < spark.read.parquet(output).count() <= 6


def test_displaced_post_reenters_top_k_without_query_restart(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    table = TopPostTable(spark, output, k=1)
    input_dir.mkdir()
    query = start_feed_merge(
        table,
        stream_parquet(spark, str(input_dir), schemas.POST_FEED_SCHEMA),
        "0 seconds",
    )

    def ingest_and_get_top_posts(fetch_id, post_id, favorites):
        record = (
            fetch_id,
            odd_tables.START,
            post_id,
            "a",
            None,
            None,
            "False",
            0,
            favorites,
        )
        odd_tables.write_table(tmp_path / "next.parquet", "post_feed", [record])
        (tmp_path / "next.parquet").rename(input_dir / f"{fetch_id}.parquet")
        while table.store.version() < fetch_id:
            query.processAllAvailable()
        return collect_rows(table.top_posts().select("post_id", "popularity"))

    try:
        assert ingest_and_get_top_posts(0, post_id=1, favorites=5) == [(1, 5)]
        assert ingest_and_get_top_posts(1, post_id=2, favorites=9) == [(2, 9)]
        assert ingest_and_get_top_posts(2, post_id=2, favorites=None) == [(1, 5)]
    finally:
        query.stop()
