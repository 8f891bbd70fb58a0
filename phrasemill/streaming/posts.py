"""Streaming jobs for CSV exports and the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from phrasemill.functions.text import TextPreprocessor
from phrasemill.jobs.feed_tables import FeedTable
from phrasemill.operators.joins import join_dimension
from phrasemill.operators.phrases import explode_distinct_phrases, top_k_phrases
from phrasemill.operators.relational import where_not_null
from phrasemill.operators.versions import digest, deduplicate
from phrasemill.session import task_count
from phrasemill.similarity import Corpus
from phrasemill.similarity.index import SimilarityIndex
from phrasemill.sources.exports import stream_post_records
from phrasemill.sources.schemas import POST_COLUMNS, POSTS_SCHEMA
from phrasemill.sources.store import (
    AppendTable,
    UpsertTable,
    TableStore,
    AggregateTable,
)
from phrasemill.streaming.sink import write_stream
from phrasemill.workspace import materialize


def start_feed_merge(
    table: FeedTable, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query that merges a stream of fetches into a ``FeedTable``."""
    return write_stream(feed, table.store, table.merge, interval)


class ExportIngest:
    """Ingests CSV exports, deduplicating valid records and quarantining invalid ones."""

    _TABLES = {
        "accepted": AppendTable(POSTS_SCHEMA),
        "quarantine": AppendTable("file string, problem string, raw_text string"),
    }

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path, self._TABLES)

    def follow(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting files as they arrive in ``input_dir``."""

        def write_batch(batch: DataFrame, batch_label: str) -> None:
            accepted = batch.where("is_valid").select(*POST_COLUMNS)
            quarantine = batch.where("NOT is_valid").select(
                "file", "problem", "raw_text"
            )
            self.store.update(
                {"accepted": accepted, "quarantine": quarantine}, batch_label
            )

        records = stream_post_records(self.store.spark, input_dir)
        valid = records.where("is_valid").withColumn("digest", digest(*POST_COLUMNS))
        # Repartition invalid records, or each action on the batch would run a task per few files.
        invalid = records.where("NOT is_valid").repartition(
            task_count(self.store.spark), "file"
        )
        combined = deduplicate(valid, ["digest"]).drop("digest").union(invalid)
        return write_stream(combined, self.store, write_batch, interval)

    def accepted(self) -> DataFrame:
        """Return the deduplicated valid records ingested so far."""
        return self.store.read("accepted")

    def quarantine(self) -> DataFrame:
        """Return the quarantined records as ``file, problem, raw_text``."""
        return self.store.read("quarantine")


class TrendingPhrases:
    """Tracks the top ``k`` phrases by post count in each sliding window of fetch time.

    The streaming query is stateless. A table with one row per post version records what has been
    counted, and each micro-batch increments the stored counts using only its new versions.

    Counts never decrease, so a phrase in a window's top k was also in the top k of the changed
    counts in the batch that last incremented it. Reads only need these candidates (``leaders``).
    """

    _COUNT = "window_start timestamp, phrase string, n_posts bigint"
    _KEYS = ["window_start", "phrase"]
    _TABLES = {
        "versions": AppendTable(
            "post_id bigint, text string, slide timestamp", ["post_id"]
        ),
        "counts": AggregateTable(_COUNT, _KEYS),
        "leaders": UpsertTable(_COUNT, _KEYS),
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        text: TextPreprocessor,
        k: int = 10,
        slide_hours: int = 6,
        slides_per_window: int = 4,
        **store_options,
    ):
        self.store = TableStore(spark, path, self._TABLES, **store_options)
        self._text = text
        self._k = k
        self._slide = f"{slide_hours} hours"
        self._length = f"{slide_hours * slides_per_window} hours"

    def follow(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over the post feed."""
        return write_stream(feed, self.store, self._count, interval)

    def _count(self, batch: DataFrame, batch_label: str) -> None:
        # Fetches of the same text in one slide interval share windows, so they form one version.
        slide = window("fetched_at", self._slide)["start"].alias("slide")
        incoming = (
            where_not_null(batch, "text").select("post_id", "text", slide).distinct()
        )
        existing = self.store.read_for("versions", incoming, ["post_id"])
        new_versions = materialize(
            join_dimension(incoming, existing, incoming.columns, "anti")
        )
        counted = self._sightings(
            join_dimension(
                existing, new_versions.select("post_id").distinct(), "post_id", "semi"
            )
        )
        uncounted = join_dimension(
            self._sightings(new_versions), counted, counted.columns, "anti"
        ).distinct()
        deltas = materialize(
            uncounted.groupBy(*self._KEYS).agg(count("*").alias("n_posts"))
        )

        prior_counts = join_dimension(
            self.store.read_for("counts", deltas, self._KEYS),
            deltas,
            self._KEYS,
            "semi",
        )
        candidates = self._ranked(
            self._TABLES["counts"].add_up(deltas.union(prior_counts))
        ).drop("rank")
        self.store.update(
            {"versions": new_versions, "counts": deltas, "leaders": candidates},
            batch_label,
        )

    def _sightings(self, versions: DataFrame) -> DataFrame:
        phrases = explode_distinct_phrases(
            versions, self._text.terms("text"), ["post_id", "slide"]
        )
        window_start = window("slide", self._length, self._slide)["start"].alias(
            "window_start"
        )
        return phrases.select(window_start, "phrase", "post_id")

    def top_phrases(self) -> DataFrame:
        """Return the current ``window_start, rank, phrase, n_posts``, including open windows."""
        ranked = self._ranked(self.store.read("leaders"))
        return ranked.select("window_start", "rank", "phrase", "n_posts")

    def _ranked(self, counts: DataFrame) -> DataFrame:
        return top_k_phrases(counts, ["window_start"], self._k, count="n_posts")


class RepeatAlerts:
    """Emits one alert for each fetch that is a near-duplicate of a different archived post."""

    _ALERTS = AppendTable(
        "fetch_id bigint, post_id bigint, match_id bigint, score double, n_matches bigint"
    )

    def __init__(
        self, spark: SparkSession, path: str, index_path: str, text: TextPreprocessor
    ):
        self.store = TableStore(spark, path, {"alerts": self._ALERTS})
        self._index = SimilarityIndex(spark, index_path)
        self._text = text

    @staticmethod
    def index_archive(
        posts: DataFrame, text: TextPreprocessor, index_path: str
    ) -> None:
        """Fit term weights on the archive and save the similarity index used by the stream."""
        archive = Corpus.from_terms(
            where_not_null(posts, "text"), "post_id", text.terms("text")
        )
        SimilarityIndex.build(archive, index_path)

    def follow(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over the post feed."""

        def write_batch(batch: DataFrame, batch_label: str) -> None:
            terms = self._text.terms("text")
            batch_corpus = Corpus.from_terms(
                batch, "fetch_id", terms, carry=["post_id"]
            )
            alerts = self._index.closest(batch_corpus, own_id="post_id")
            self.store.update(
                {"alerts": alerts.withColumnRenamed("id", "fetch_id")}, batch_label
            )

        fetches = where_not_null(feed, "text").select("fetch_id", "post_id", "text")
        return write_stream(
            deduplicate(fetches, ["fetch_id"]), self.store, write_batch, interval
        )

    def alerts(self) -> DataFrame:
        """Return the stored alerts as ``fetch_id, post_id, match_id, score, n_matches``."""
        return self.store.read("alerts")
