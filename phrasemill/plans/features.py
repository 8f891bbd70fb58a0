"""Queries that extract term weights and feature vectors from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.operators.tfidf import IdfModel, explode_vector_entries
from phrasemill.reports import features
from phrasemill.sources.store import TableStore
from phrasemill.sources.tables import DataFolder, register_temp_view
from phrasemill.workspace import new_shared_path


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each review as a sparse vector of hashed term counts."""
    data = DataFolder(spark, folder)
    return features.hashed_review_counts(data.reviews, data.review_text)


def hash_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count hash collisions among post terms at five vector sizes."""
    data = DataFolder(spark, folder)
    return features.count_hash_collisions(data.posts, data.post_text)


def post_tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build per-author TF-IDF vectors with row IDs and return them as sparse matrix entries.

    The vectors are also registered as the temp view ``post_features``.
    """
    data = DataFolder(spark, folder)
    vectors = register_temp_view(
        features.build_feature_vectors(data.table("posts"), data.post_text),
        "post_features",
    )
    return explode_vector_entries(vectors, "features", ["handle", "row_id", "post_id"])


def author_idf_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the per-author IDF model, and return its fitted values."""
    idf_table = _save_and_reload_author_idf(DataFolder(spark, folder)).table()
    return idf_table.withColumnRenamed("n_docs", "n_posts")


def feed_features_from_saved_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute term weights for the feed's new posts using each author's saved IDF model."""
    data = DataFolder(spark, folder)
    feed = data.table("post_feed")
    posts = data.table("posts")
    return features.new_post_weights(
        feed, posts, _save_and_reload_author_idf(data), data.post_text
    )


def post_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's top three terms by TF-IDF weight."""
    data = DataFolder(spark, folder)
    return features.extract_keywords(data.posts, data.post_text)


def post_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar posts for each search query."""
    data = DataFolder(spark, folder)
    return features.search(data.posts, data.table("search_texts"), data.post_text)


def post_bit_signatures(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Compute, store and return a 20-bit signature for each post.

    The Hamming distance between two signatures estimates the angle between the posts' vectors.
    """
    data = DataFolder(spark, folder)
    store = TableStore(spark, new_shared_path(spark, "signatures"))
    store.replace(
        {
            "signatures": features.compute_bit_signatures(
                data.posts, data.post_text, seed=seed
            )
        }
    )
    return store.read("signatures").select("post_id", "handle", "signature")


def _save_and_reload_author_idf(data: DataFolder) -> IdfModel:
    path = new_shared_path(data.spark, "author-idf")
    features.author_idf(data.posts, data.post_text).save(path)
    return IdfModel.load(data.spark, path)
