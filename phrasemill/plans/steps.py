"""Individual steps of the review and post pipelines, runnable standalone to inspect their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from phrasemill.functions.text import remove_stop_words, tokenize
from phrasemill.operators import relational
from phrasemill.operators.phrases import (
    count_phrases,
    top_k_phrases,
    explode_phrases,
    with_text_stages,
)
from phrasemill.operators.ranking import number_rows, top_k
from phrasemill.operators.summaries import describe_numeric, value_counts
from phrasemill.operators.tfidf import (
    HASH_BUCKETS,
    IdfModel,
    hashing_tf,
    explode_vector_entries,
    to_bag_of_words,
)
from phrasemill.reports import engagement, similar_texts
from phrasemill.reports.post_phrases import authored
from phrasemill.reports.review_phrases import labelled_texts
from phrasemill.similarity import (
    MIN_COSINE,
    Corpus,
    Scope,
    SignatureSearch,
    find_similar,
)
from phrasemill.sources.tables import (
    DataFolder,
    cache_table,
    register_temp_view,
    run_sql,
)
from phrasemill.workspace import materialize


def stored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw reviews table."""
    return DataFolder(spark, folder).table("reviews")


def cached_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and cache the feedback, and register it as the temp view ``recent_feedback``."""
    feedback = DataFolder(spark, folder).table("product_feedback").distinct()
    return register_temp_view(cache_table(feedback), "recent_feedback")


def repost_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each author's posts that are reposts, using SQL on a temp view."""
    query = """
        SELECT handle, count(*) AS n_posts, count_if(is_retweet = :flag) / count(*) AS repost_share
        FROM stored_posts
        GROUP BY handle
    """
    tables = {"stored_posts": DataFolder(spark, folder).table("posts")}
    return run_sql(spark, query, tables, {"flag": "True"})


def posts_with_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Select and rename post columns for display in a report."""
    column_mapping = {
        "post_id": "id",
        "handle": "author",
        "text": "post",
        "retweet_count": "# reposts",
    }
    return relational.select_and_rename(
        DataFolder(spark, folder).table("posts"), column_mapping
    )


def posts_of_busiest_author(spark: SparkSession, folder: str) -> DataFrame:
    """Return all posts by the author with the highest post count."""
    posts = DataFolder(spark, folder).table("posts")
    return relational.where_equal(
        posts, "handle", engagement.find_most_active_author(posts)
    )


def original_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts that are not reposts."""
    return relational.filter_original_posts(DataFolder(spark, folder).table("posts"))


def review_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's rating and ``is_positive`` label."""
    ratings = DataFolder(spark, folder).table("reviews").select("review_id", "rating")
    return relational.with_label(ratings)


def negative_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews with a rating below 4."""
    labelled_reviews = relational.with_label(DataFolder(spark, folder).table("reviews"))
    return relational.where_equal(labelled_reviews, "is_positive", False)


def post_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each post's popularity as favourites plus reposts."""
    scored_posts = relational.with_popularity(DataFolder(spark, folder).table("posts"))
    return scored_posts.select("post_id", "handle", "popularity")


def tagged_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts with a leading ``origin`` column set to ``archive``."""
    return relational.prepend_constant_column(
        DataFolder(spark, folder).table("posts"), "origin", "archive"
    )


def product_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Union reviews and feedback. Feedback rows have a null rating."""
    data = DataFolder(spark, folder)
    reviews = data.table("reviews").selectExpr("product_id", "review AS text", "rating")
    feedback = data.table("product_feedback").selectExpr(
        "product_id", "feedback AS text"
    )
    return relational.union_all(reviews, feedback)


def post_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive zero-based row numbers to posts, ordered by ``post_id``."""
    post_ids = DataFolder(spark, folder).table("posts").select("post_id")
    return number_rows(post_ids, ["post_id"], "row_id")


def repost_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each distinct ``is_retweet`` value."""
    return value_counts(DataFolder(spark, folder).table("posts"), "is_retweet")


def popularity_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of post popularity."""
    return describe_numeric(post_popularity(spark, folder), "popularity")


def overall_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate engagement over all original posts, as a baseline for per-author metrics."""
    return engagement.summary(DataFolder(spark, folder).table("posts"), by=[])


def overall_top_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most popular posts overall."""
    order_by = [desc("popularity"), "post_id"]
    return top_k(post_popularity(spark, folder), [], order_by, engagement.TOP_POSTS)


def overall_top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent trigrams across all posts."""
    data = DataFolder(spark, folder)
    return top_k_phrases(
        count_phrases(data.posts, data.post_text.terms("text")), [], 10
    )


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Strip punctuation from each post's text."""
    data = DataFolder(spark, folder)
    return data.posts.select(
        "post_id", data.post_text.clean("text").alias("clean_text")
    )


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Split each review into lowercase tokens."""
    data = DataFolder(spark, folder)
    tokens = tokenize(data.review_text.clean("review"))
    return data.reviews.select("review_id", tokens.alias("tokens"))


def review_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's tokens with stop words removed."""
    terms = remove_stop_words("tokens", DataFolder(spark, folder).stop_words)
    return review_tokens(spark, folder).select("review_id", terms.alias("terms"))


def review_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's trigrams in order of appearance."""
    data = DataFolder(spark, folder)
    return data.reviews.select(
        "review_id", data.review_text.phrases("review").alias("phrases")
    )


def review_text_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of every text preprocessing stage for each review."""
    data = DataFolder(spark, folder)
    texts = data.reviews.select("review_id", "review")
    return with_text_stages(texts, "review", data.review_text).drop("review")


def post_phrase_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Explode posts into one row per trigram occurrence."""
    data = DataFolder(spark, folder)
    return explode_phrases(data.posts, data.post_text.terms("text"), ["post_id"])


def labelled_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Explode rated reviews into one ``is_positive, phrase`` row per trigram occurrence."""
    data = DataFolder(spark, folder)
    labelled_reviews = labelled_texts(data.reviews)
    return explode_phrases(
        labelled_reviews, data.review_text.terms("review"), ["is_positive"]
    ).drop("pos")


def hashed_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's term counts by hash bucket."""
    data = DataFolder(spark, folder)
    bags = to_bag_of_words(
        data.posts, data.post_text.terms("text"), ["post_id"], HASH_BUCKETS
    )
    return bags.selectExpr("post_id", "bag.term AS buckets", "bag.count AS counts")


def review_matrix_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review-by-bucket term frequency matrix, with one row per entry."""
    data = DataFolder(spark, folder)
    distinct_reviews = data.reviews.select("review_id", "review").distinct()
    vectors = hashing_tf(distinct_reviews, data.review_text.terms("review"), "counts")
    return explode_vector_entries(vectors, "counts", ["review_id"])


def overall_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term's inverse document frequency over all posts."""
    data = DataFolder(spark, folder)
    posts = relational.where_not_null(data.posts, "text")
    return IdfModel.fit(
        to_bag_of_words(posts, data.post_text.terms("text"), [])
    ).table()


def post_term_weights(
    spark: SparkSession, folder: str, n_buckets: int | None = None
) -> DataFrame:
    """Compute the TF-IDF weight of each term in each post, with IDF fitted per author."""
    data = DataFolder(spark, folder)
    key_cols = ["handle", "post_id"]
    bags = materialize(
        to_bag_of_words(
            authored(data.posts), data.post_text.terms("text"), key_cols, n_buckets
        )
    )
    return (
        IdfModel.fit(bags, ["handle"]).weigh(bags).select(*key_cols, "term", "weight")
    )


def post_bucket_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TF-IDF weight of each hash bucket in each post, with IDF fitted per author."""
    return post_term_weights(spark, folder, HASH_BUCKETS).withColumnRenamed(
        "term", "bucket"
    )


def pairs_by_signatures(
    spark: SparkSession,
    folder: str,
    min_cosine: float = MIN_COSINE,
    search: SignatureSearch = SignatureSearch(bits=48, recall=0.8),
) -> DataFrame:
    """Find similar post pairs by signature search over hashed term vectors.

    Candidate pairs are neighbours in at least one sort order of their bit signatures.
    """
    data = DataFolder(spark, folder)
    search_options = {"search": search, "n_buckets": HASH_BUCKETS}
    return similar_texts.match_posts(
        data.posts, data.post_text, min_cosine, **search_options
    ).pairs()


def pairs_under_one_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Return all similar post pairs using global IDF, including posts with no author."""
    data = DataFolder(spark, folder)
    posts = relational.where_not_null(data.posts, "text")
    corpus = Corpus.from_terms(posts, "post_id", data.post_text.terms("text"))
    return find_similar(corpus, corpus.fit_idf()).pairs()


def all_repeats_within_author(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of similar posts by the same author, with both timestamps and texts."""
    data = DataFolder(spark, folder)
    matches = similar_texts.match_posts(
        data.posts, data.post_text, scope=Scope.WITHIN_GROUPS
    )
    pairs = matches.pairs(col("group_a").alias("handle"))
    return similar_texts.build_within_author_report(pairs, data.table("posts"))


def all_repeats_across_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of similar posts by different authors, with both handles and texts."""
    data = DataFolder(spark, folder)
    matches = similar_texts.match_posts(
        data.posts, data.post_text, scope=Scope.ACROSS_GROUPS
    )
    return similar_texts.build_cross_author_report(matches.pairs(), data.table("posts"))
