"""End-to-end post analysis: top phrases, engagement and post similarity."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from phrasemill.functions.measures import is_original, popularity
from phrasemill.functions.text import TextPreprocessor
from phrasemill.operators.joins import enrich_pairs
from phrasemill.operators.ranking import sort_descending
from phrasemill.operators.relational import where_not_null
from phrasemill.reports import engagement, post_phrases
from phrasemill.reports.features import build_feature_vectors
from phrasemill.similarity import (
    MIN_COSINE,
    Corpus,
    SampledTermSearch,
    Search,
    find_similar,
)
from phrasemill.sources.exports import read_valid_posts
from phrasemill.sources.schemas import POST_COLUMNS
from phrasemill.sources.store import TableStore
from phrasemill.sources.tables import register_temp_view
from phrasemill.workspace import cached, materialize


def analyse_posts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words: Iterable[str],
    min_cosine: float = MIN_COSINE,
    search: Search = SampledTermSearch(),
    view_name: str = "exported_posts",
) -> TableStore:
    """Read CSV exports from ``input_path`` and publish these reports together to ``output_path``:

    * ``engagement``, ``top_posts`` and ``top_phrases`` per author;
    * ``features``: row-numbered TF-IDF vectors, fitted per author;
    * ``similar_within_author`` and ``similar_across_authors``, from a single similarity join;
    * ``authors``: one summary row per author.

    Files may have extra columns, in any order, and ``post_id`` is optional. Valid records are
    registered as the temp view ``view_name``. Records are not deduplicated, so the similarity
    reports identify a post by its ``overall_row`` in ``features``.
    """
    posts = register_temp_view(
        materialize(read_valid_posts(spark, input_path)), view_name
    )
    return analyse_loaded_posts(posts, output_path, stop_words, min_cosine, search)


def analyse_loaded_posts(
    posts: DataFrame,
    output_path: str,
    stop_words: Iterable[str],
    min_cosine: float = MIN_COSINE,
    search: Search = SampledTermSearch(),
    id_column: str = "post_id",
) -> TableStore:
    """Publish the ``analyse_posts`` reports for a stored table, which is scanned several times.

    Pass ``id_column="row_id"`` for the output of ``load_posts_by_header``.
    """
    preprocessor = TextPreprocessor.for_posts(stop_words)
    posts = posts.select(col(id_column).alias("post_id"), *POST_COLUMNS[1:])
    top_phrases = post_phrases.top_by_author(posts, preprocessor)
    features = materialize(build_feature_vectors(posts, preprocessor))

    corpus = Corpus.from_vectors(features, "overall_row", "features")
    pairs = find_similar(corpus, None, min_cosine, search=search).pairs()
    detail_columns = ["handle", "post_id", "time", "text"]
    pairs = enrich_pairs(pairs, features, "overall_row", detail_columns)

    def filter_and_sort_pairs(condition: str) -> DataFrame:
        return sort_descending(pairs.where(condition), "score", "id_a", "id_b")

    store = TableStore(posts.sparkSession, output_path)
    with cached(top_phrases, pairs):
        reports = {
            "engagement": engagement.summary(posts),
            "top_posts": engagement.top_posts(posts),
            "top_phrases": top_phrases,
            "features": features,
            "similar_within_author": filter_and_sort_pairs("handle_a = handle_b"),
            "similar_across_authors": filter_and_sort_pairs("handle_a <> handle_b"),
            "authors": _build_author_overview(posts, top_phrases),
        }
        store.replace(reports)
    return store


def _build_author_overview(posts: DataFrame, top_phrases: DataFrame) -> DataFrame:
    def average_over_originals(column: str) -> Column:
        return avg(when(is_original(), col(column)))

    by_author = where_not_null(posts, "handle").groupBy("handle")
    author_stats = by_author.agg(
        count("*").alias("n_posts"),
        count_if(is_original()).alias("n_originals"),
        average_over_originals("retweet_count").alias("avg_retweets"),
        average_over_originals("favorite_count").alias("avg_favorites"),
        F.max(popularity()).alias("top_popularity"),
    )
    top_phrase_by_author = top_phrases.where("rank = 1").selectExpr(
        "handle", "phrase AS top_phrase"
    )
    return author_stats.join(top_phrase_by_author, "handle", "left")
