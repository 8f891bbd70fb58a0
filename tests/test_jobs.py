"""End-to-end tests for batch jobs, from input folders to published tables, including reruns."""

import random

import pyarrow.parquet as pq
import pytest
from phrasemill.jobs.feed_tables import (
    IdfTable,
    PhraseCountTable,
    PostTable,
    TopPostTable,
)
from phrasemill.jobs.loading import load_reviews
from phrasemill.plans import exports_sql, shared_sql, updates_sql
from phrasemill.sources.exports import unpack_exports
from phrasemill.sources.schemas import POST_FEED_SCHEMA, SchemaError
from phrasemill.sources.tables import DataFolder
from tests.compare import assert_matches_sql

VALID_RECORDS_SQL = f"""
    SELECT {shared_sql.POST_FIELDS} FROM ({exports_sql.POSTS_CSV_LOAD}) WHERE is_valid
"""


@pytest.fixture(scope="module")
def folder(spark, odd):
    return DataFolder(spark, odd.folder)


@pytest.fixture(scope="module")
def export_files(folder, tmp_path_factory):
    return unpack_exports(
        folder.table("post_exports"), str(tmp_path_factory.mktemp("exports"))
    )


@pytest.fixture(scope="module")
def feed_pieces(spark, odd):
    feed_rows = odd.tables.rows("post_feed")
    random.Random(0).shuffle(feed_rows)
    return [
        spark.createDataFrame(feed_rows[start::3], POST_FEED_SCHEMA)
        for start in range(3)
    ]


class TestLoading:

    def test_schema_error_lists_all_mismatches(self, spark, tmp_path):
        spark.sql("SELECT 'five' AS rating").write.parquet(str(tmp_path / "in"))
        error_pattern = "'rating' is string, expected numeric.*'review' is missing"
        with pytest.raises(SchemaError, match=error_pattern):
            load_reviews(spark, str(tmp_path / "in"), str(tmp_path / "out"))


class TestMergingTheFeedInPiecesAndThenAgain:
    OPTIONS = {"compact_after": 2, "small_bytes": 0}

    @pytest.fixture
    def merged(self, folder, feed_pieces):
        def merge_into(table):
            table.build(folder.posts)
            for batch in feed_pieces:
                assert not table.merge(batch).isEmpty()
            assert table.merge(folder.table("post_feed")).isEmpty()
            return table

        return merge_into

    def test_posts(self, spark, odd, merged, tmp_path):
        table = merged(PostTable(spark, str(tmp_path), **self.OPTIONS))
        assert_matches_sql(table.posts(), updates_sql.POSTS_UPSERT, odd.folder)

    def test_phrase_counts(self, spark, odd, folder, merged, tmp_path):
        table = merged(
            PhraseCountTable(spark, str(tmp_path), folder.post_text, **self.OPTIONS)
        )
        recompute_sql = shared_sql.author_phrase_counts_sql(updates_sql.POSTS_UPSERT)
        expected = (
            f"SELECT handle, phrase, n FROM ({recompute_sql}) WHERE handle IS NOT NULL"
        )
        assert_matches_sql(table.counts(), expected, odd.folder)
        assert table.refresh(folder.table("post_feed")).isEmpty()

    def test_idf(self, spark, odd, folder, merged, tmp_path):
        table = merged(IdfTable(spark, str(tmp_path), folder.post_text))
        expected = f"SELECT term, doc_freq, idf FROM ({updates_sql.IDF_REFRESH})"
        assert_matches_sql(table.model().table().drop("n_docs"), expected, odd.folder)

    def test_top_posts(self, spark, odd, merged, tmp_path):
        table = merged(TopPostTable(spark, str(tmp_path), **self.OPTIONS))
        expected = shared_sql.top_posts(updates_sql.POSTS_UPSERT)
        assert_matches_sql(table.top_posts(), expected, odd.folder)
