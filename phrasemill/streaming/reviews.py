"""Streaming jobs for reviews and product feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from phrasemill.functions.text import TextPreprocessor
from phrasemill.models.naive_bayes import NaiveBayes
from phrasemill.operators.versions import deduplicate
from phrasemill.reports import ratings
from phrasemill.reports.review_phrases import pivot_counts_by_label, labelled_texts
from phrasemill.sources.store import (
    AppendTable,
    UpsertTable,
    TableStore,
    AggregateTable,
)
from phrasemill.streaming.sink import write_stream


class DailyRatings:
    """Maintains daily review counts and mean ratings, upserting the changed days in each batch."""

    _DAYS = UpsertTable(
        "review_date date, n_reviews bigint, n_rated bigint, n_positive bigint, mean_rating double",
        ["review_date"],
    )

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path, {"days": self._DAYS})

    def follow(self, reviews: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over reviews."""

        def write_batch(batch: DataFrame, batch_label: str) -> None:
            self.store.update({"days": batch}, batch_label)

        return write_stream(
            ratings.summarize_by_day(reviews), self.store, write_batch, interval
        )

    def days(self) -> DataFrame:
        """Return the current daily aggregates."""
        return self.store.read("days")


class LivePhraseCounts:
    """Maintains phrase counts per sentiment label.

    The state store holds only review IDs. Phrases have much higher cardinality, so each
    micro-batch adds its counts to the stored table instead.
    """

    _COUNTS = AggregateTable(
        "phrase string, n_positive bigint, n_negative bigint", ["phrase"]
    )

    def __init__(self, spark: SparkSession, path: str, text: TextPreprocessor):
        self.store = TableStore(spark, path, {"counts": self._COUNTS})
        self._text = text

    def follow(self, reviews: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over reviews."""

        def write_batch(batch: DataFrame, batch_label: str) -> None:
            self.store.update(
                {"counts": pivot_counts_by_label(batch, self._text)}, batch_label
            )

        deduplicated = deduplicate(labelled_texts(reviews), ["review_id"])
        return write_stream(deduplicated, self.store, write_batch, interval)

    def counts(self) -> DataFrame:
        """Return the current phrase counts."""
        return self.store.read("counts")


class FeedbackSentiment:
    """Predicts sentiment once per feedback record using a saved naive Bayes model."""

    _PREDICTIONS = AppendTable(
        "feedback_id bigint, log_odds double, is_positive boolean"
    )

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        self.store = TableStore(spark, path, {"predictions": self._PREDICTIONS})
        self._model = NaiveBayes.load(spark, model_path)

    def follow(
        self, feedback: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over feedback."""

        def write_batch(batch: DataFrame, batch_label: str) -> None:
            predictions = self._model.predict(batch, ["feedback_id"], "feedback").drop(
                "n_known"
            )
            self.store.update({"predictions": predictions}, batch_label)

        deduplicated = deduplicate(
            feedback.select("feedback_id", "feedback"), ["feedback_id"]
        )
        return write_stream(deduplicated, self.store, write_batch, interval)

    def predictions(self) -> DataFrame:
        """Return the stored predictions."""
        return self.store.read("predictions")
