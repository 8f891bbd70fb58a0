"""Queries on review ratings and review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.jobs.loading import load_reviews
from phrasemill.jobs.review_analysis import analyse_reviews
from phrasemill.operators.ranking import sort_descending
from phrasemill.operators.relational import union_all, where_equal, with_label
from phrasemill.operators.summaries import describe_numeric, value_counts
from phrasemill.reports import ratings, review_phrases
from phrasemill.sources.tables import DataFolder
from phrasemill.workspace import new_shared_path


def review_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all review reports and read back the positive and negative phrase counts."""
    data = DataFolder(spark, folder)
    output_path = new_shared_path(spark, "review-analysis")
    reports = analyse_reviews(spark, data.path("reviews"), output_path, data.stop_words)
    return union_all(reports.read("positive_phrases"), reports.read("negative_phrases"))


def reviews_parquet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the reviews, and return both the accepted and the quarantined rows with their status."""
    source_path = DataFolder(spark, folder).path("reviews")
    store = load_reviews(spark, source_path, new_shared_path(spark, "reviews"))
    return union_all(store.read("accepted"), store.read("quarantine"))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per rating, most frequent first."""
    return value_counts(DataFolder(spark, folder).table("reviews"), "rating")


def rating_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of the ratings."""
    return describe_numeric(DataFolder(spark, folder).table("reviews"), "rating")


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rating statistics and the share of positive reviews for each product."""
    return ratings.summarize_by_product(DataFolder(spark, folder).table("reviews"))


def reviews_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reviews, labelled as positive where the rating is at least 4."""
    return with_label(DataFolder(spark, folder).table("reviews"))


def review_whitespace_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Strip punctuation from review text and normalize its whitespace."""
    return review_phrases.clean_review_texts(DataFolder(spark, folder).reviews)


def review_phrase_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per trigram occurrence, with its review's label."""
    data = DataFolder(spark, folder)
    return review_phrases.labelled_occurrences(data.reviews, data.review_text)


def review_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each trigram's occurrences in positive and in negative reviews."""
    data = DataFolder(spark, folder)
    return review_phrases.count_by_label(data.reviews, data.review_text)


def positive_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return all trigrams in positive reviews, most frequent first."""
    counts = where_equal(review_phrase_counts(spark, folder), "is_positive", True)
    return sort_descending(counts.select("phrase", "n"), "n", "phrase")


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Use a sketch to find phrases with a relative frequency above 1 in 5,000 within a label."""
    data = DataFolder(spark, folder)
    return review_phrases.frequent_by_label(data.reviews, data.review_text)


def review_ngrams_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent n-grams per label for each n from 1 to 5."""
    data = DataFolder(spark, folder)
    return review_phrases.top_by_length(data.reviews, data.review_text)


def product_top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three phrases per product and label, each with an example review ID."""
    data = DataFolder(spark, folder)
    return review_phrases.top_by_product(data.reviews, data.review_text)


def phrase_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each recurring phrase by its relative frequency in positive versus negative reviews."""
    data = DataFolder(spark, folder)
    return review_phrases.compute_polarity(data.reviews, data.review_text)


def term_rating_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating and positive share of the reviews containing each term."""
    data = DataFolder(spark, folder)
    return review_phrases.compute_term_ratings(data.reviews, data.review_text)


def review_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Find bigram collocations, scored by lift (observed over expected frequency)."""
    data = DataFolder(spark, folder)
    return review_phrases.find_collocations(data.reviews, data.review_text)
