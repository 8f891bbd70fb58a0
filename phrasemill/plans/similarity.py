"""Queries for post and review similarity and message clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.reports import messages, search_quality, similar_texts
from phrasemill.similarity import MIN_COSINE, SampledTermSearch, Search
from phrasemill.sources.tables import DataFolder, register_temp_view
from phrasemill.workspace import materialize


def similar_posts_within_author(
    spark: SparkSession,
    folder: str,
    min_cosine: float = MIN_COSINE,
    search: Search = SampledTermSearch(),
) -> DataFrame:
    """Return pairs of similar posts by the same author and register them as a temp view.

    The default search is approximate and may miss a few pairs.
    """
    data = DataFolder(spark, folder)
    pairs = similar_texts.find_pairs_within_author(
        data.posts, data.post_text, min_cosine, search
    )
    return register_temp_view(materialize(pairs), "similar_within_author")


def similar_posts_across_authors(
    spark: SparkSession,
    folder: str,
    min_cosine: float = MIN_COSINE,
    search: Search = SampledTermSearch(),
) -> DataFrame:
    """Return pairs of similar posts by different authors and register them as a temp view.

    The default search is approximate and may miss a few pairs.
    """
    data = DataFolder(spark, folder)
    pairs = similar_texts.find_pairs_across_authors(
        data.posts, data.post_text, min_cosine, search
    )
    return register_temp_view(materialize(pairs), "similar_across_authors")


def similar_posts_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return all post pairs with a TF-IDF cosine similarity of at least 0.75."""
    data = DataFolder(spark, folder)
    return similar_texts.find_all_pairs(data.posts, data.post_text)


def similar_posts_by_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return all similar post pairs, using trigrams as features."""
    data = DataFolder(spark, folder)
    return similar_texts.find_pairs_by_phrases(data.posts, data.post_text)


def similar_pair_shared_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three terms contributing most to the score of each similar cross-author pair."""
    data = DataFolder(spark, folder)
    return similar_texts.top_shared_terms(data.posts, data.post_text)


def idf_scope_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the similar pairs found with global IDF and with per-author IDF."""
    data = DataFolder(spark, folder)
    return similar_texts.compare_idf_scopes(data.posts, data.post_text)


def post_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five approximate nearest neighbours per post, with cosine similarity >= 0.5."""
    data = DataFolder(spark, folder)
    return similar_texts.find_nearest_posts(data.posts, data.post_text)


def similar_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and near-duplicate review pairs, within and across products.

    The search is approximate and may miss a few pairs.
    """
    data = DataFolder(spark, folder)
    return similar_texts.find_similar_reviews(data.reviews, data.review_text)


def author_repetition_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each author's posts that are similar to another of their posts."""
    data = DataFolder(spark, folder)
    return messages.compute_repetition_rates(data.posts, data.post_text)


def author_message_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate similar post pairs by author pair to measure content overlap."""
    data = DataFolder(spark, folder)
    return messages.compute_author_overlap(data.posts, data.post_text)


def message_first_source(spark: SparkSession, folder: str) -> DataFrame:
    """Find each post's earliest preceding similar post by another author."""
    data = DataFolder(spark, folder)
    return messages.find_earliest_sources(data.posts, data.post_text)


def message_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster posts by the connected components of the similarity graph."""
    data = DataFolder(spark, folder)
    return messages.clusters(data.posts, data.post_text)


def message_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each post's centrality in the similarity graph."""
    data = DataFolder(spark, folder)
    return messages.centrality(data.posts, data.post_text)


def similarity_recall_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure recall per score band for the default signature search."""
    data = DataFolder(spark, folder)
    return search_quality.recall_by_band(data.posts, data.post_text)


def sampled_search_recall_audit(
    spark: SparkSession, folder: str, search: Search = SampledTermSearch()
) -> DataFrame:
    """Measure recall per score band for the search used by the pair reports."""
    data = DataFolder(spark, folder)
    return search_quality.measure_recall_by_band(data.posts, data.post_text, search)


def similar_reports_completeness(
    spark: SparkSession,
    folder: str,
    min_cosine: float = MIN_COSINE,
    search: Search = SampledTermSearch(),
) -> DataFrame:
    """Measure recall per author for the within-author and cross-author pair reports."""
    data = DataFolder(spark, folder)
    return search_quality.measure_recall_by_author(
        data.posts, data.post_text, min_cosine, search
    )


def similarity_settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the signature search's recall and comparison count in a parameter sweep.

    The sweep varies the number of bits, neighbours and permutations.
    """
    data = DataFolder(spark, folder)
    return search_quality.run_parameter_sweep(data.posts, data.post_text)
