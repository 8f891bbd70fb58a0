"""End-to-end review analysis: rating distribution and phrase counts by sentiment."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from phrasemill.functions.measures import MIN_POSITIVE_RATING
from phrasemill.functions.text import DEFAULT_NGRAM_SIZE, TextPreprocessor
from phrasemill.jobs.loading import read_reviews
from phrasemill.operators.phrases import count_phrases, with_text_stages
from phrasemill.operators.ranking import sort_descending
from phrasemill.operators.relational import where_equal, where_not_null, with_label
from phrasemill.operators.summaries import describe_numeric, value_counts
from phrasemill.sources.store import TableStore
from phrasemill.workspace import materialize


def analyse_reviews(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words: Iterable[str],
    min_positive_rating: float = MIN_POSITIVE_RATING,
    ngram_size: int = DEFAULT_NGRAM_SIZE,
) -> TableStore:
    """Read Parquet reviews and publish these reports together to ``output_path``:

    * ``rating_histogram`` and ``rating_statistics``;
    * ``labelled_reviews``, with their tokens, terms and phrases;
    * ``positive_phrases`` and ``negative_phrases``: all phrases, by descending frequency.
    """
    preprocessor = TextPreprocessor.for_reviews(stop_words)
    reviews = read_reviews(spark, input_path)
    labelled = with_label(reviews, threshold=min_positive_rating)
    rated = where_not_null(labelled, "rating")
    counts = materialize(
        count_phrases(rated, preprocessor.terms("review"), ["is_positive"], ngram_size)
    )

    def rank_phrases(label: bool) -> DataFrame:
        return sort_descending(where_equal(counts, "is_positive", label), "n", "phrase")

    store = TableStore(spark, output_path)
    store.replace(
        {
            "rating_histogram": value_counts(reviews, "rating"),
            "rating_statistics": describe_numeric(reviews, "rating"),
            "labelled_reviews": with_text_stages(
                labelled, "review", preprocessor, ngram_size
            ),
            "positive_phrases": rank_phrases(True),
            "negative_phrases": rank_phrases(False),
        }
    )
    return store
