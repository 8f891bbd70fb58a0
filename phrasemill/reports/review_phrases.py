"""Reports on the words and phrases in reviews and their association with ratings.

Duplicate reviews are counted separately unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
)

from phrasemill.functions.measures import is_positive, is_valid_rating
from phrasemill.functions.text import (
    DEFAULT_NGRAM_SIZE,
    REVIEW_PUNCTUATION,
    TextPreprocessor,
    normalize_whitespace,
    strip_punctuation,
)
from phrasemill.operators.joins import join_dimension, overall
from phrasemill.operators.phrases import count_phrases, top_k_phrases, explode_phrases
from phrasemill.operators.relational import where_not_null, with_label
from phrasemill.operators.sketches import frequent_items
from phrasemill.workspace import materialize


def labelled_texts(reviews: DataFrame) -> DataFrame:
    """Return ``review_id, is_positive, review`` for reviews with a non-null rating and text."""
    labelled = with_label(where_not_null(reviews, "rating", "review"))
    return labelled.select("review_id", "is_positive", "review")


def rated_texts(reviews: DataFrame) -> DataFrame:
    """Return the distinct ``review_id, rating, review`` rows with text and a valid rating."""
    valid_reviews = where_not_null(reviews, "review").where(is_valid_rating())
    return valid_reviews.select("review_id", "rating", "review").distinct()


def clean_review_texts(reviews: DataFrame) -> DataFrame:
    """Strip punctuation and extra whitespace from each review and count the characters removed."""
    cleaned = normalize_whitespace(strip_punctuation("review", REVIEW_PUNCTUATION))
    n_removed = (length("review") - length("clean_review")).alias("n_removed")
    return reviews.withColumn("clean_review", cleaned).select(
        "review_id", "clean_review", n_removed
    )


def labelled_occurrences(reviews: DataFrame, text: TextPreprocessor) -> DataFrame:
    """Return one row per phrase occurrence, with the review's id and label (null if unrated)."""
    return explode_phrases(
        with_label(reviews), text.terms("review"), ["review_id", "is_positive"]
    )


def count_by_label(reviews: DataFrame, text: TextPreprocessor) -> DataFrame:
    """Count phrase occurrences per label, returning ``is_positive, phrase, n``."""
    return count_phrases(labelled_texts(reviews), text.terms("review"), ["is_positive"])


def pivot_counts_by_label(
    labelled: DataFrame, text: TextPreprocessor, n_words: int = DEFAULT_NGRAM_SIZE
) -> DataFrame:
    """Return ``phrase, n_positive, n_negative`` for input with the ``labelled_texts`` schema."""
    occurrences = explode_phrases(
        labelled, text.terms("review"), ["is_positive"], n_words
    )
    return occurrences.groupBy("phrase").agg(
        count_if("is_positive").alias("n_positive"),
        count_if(~col("is_positive")).alias("n_negative"),
    )


def frequent_by_label(
    reviews: DataFrame, text: TextPreprocessor, min_share: float = 1 / 5000
) -> DataFrame:
    """Estimate which phrases exceed ``min_share`` of each label's occurrences.

    Most phrases occur only once. Using a sketch avoids shuffling them just to filter them out.
    """
    occurrences = explode_phrases(
        labelled_texts(reviews), text.terms("review"), ["is_positive"]
    )
    return frequent_items(occurrences, "phrase", ["is_positive"], min_share)


def top_by_length(
    reviews: DataFrame, text: TextPreprocessor, max_words: int = 5, k: int = 100
) -> DataFrame:
    """Return the ``k`` most frequent phrases per label and n-gram size, up to ``max_words``."""
    tokens = labelled_texts(reviews).select(
        "is_positive", text.terms("review").alias("terms")
    )
    tokens = tokens.select("*", posexplode_outer("terms")).where(isnotnull("pos"))
    ngram_sizes = sequence(lit(1), least(lit(max_words), size("terms") - col("pos")))
    phrase = concat_ws(" ", F.slice("terms", col("pos") + 1, "n_words")).alias("phrase")
    spans = tokens.withColumn("n_words", explode(ngram_sizes))
    counts = spans.groupBy("is_positive", "n_words", phrase).agg(count("*").alias("n"))

    # Most phrases occur only once. Rank those only if a group would otherwise have under k rows.
    ranked = materialize(
        top_k_phrases(counts.where("n > 1"), ["is_positive", "n_words"], k)
    )
    if ranked.count() < 2 * max_words * k:
        ranked = top_k_phrases(counts, ["is_positive", "n_words"], k)
    return ranked.select("is_positive", "n_words", "rank", "phrase", "n")


def top_by_product(reviews: DataFrame, text: TextPreprocessor, k: int = 3) -> DataFrame:
    """Return the top ``k`` phrases per product and label in distinct reviews, with an example."""
    keys = ["product_id", "is_positive"]
    labelled = with_label(where_not_null(reviews, "product_id", "rating", "review"))
    deduplicated = labelled.select(*keys, "review_id", "review").distinct()
    occurrences = explode_phrases(
        deduplicated, text.terms("review"), [*keys, "review_id"]
    )
    counts = occurrences.groupBy(*keys, "phrase").agg(
        count("*").alias("n"), F.min("review_id").alias("example_review_id")
    )
    return top_k_phrases(counts, keys, k).select(
        *keys, "rank", "phrase", "n", "example_review_id"
    )


def compute_polarity(
    reviews: DataFrame, text: TextPreprocessor, min_count: int = 5
) -> DataFrame:
    """Compute the ``ratio`` of each phrase's smoothed rate in positive versus negative reviews."""
    counts = materialize(pivot_counts_by_label(labelled_texts(reviews), text))
    positive = col("n_positive") + 1
    negative = col("n_negative") + 1
    ratio = positive / negative * overall(counts, F.sum(negative) / F.sum(positive))
    frequent = counts.where(col("n_positive") + col("n_negative") >= min_count)
    return frequent.withColumn("ratio", ratio)


def compute_term_ratings(
    reviews: DataFrame, text: TextPreprocessor, min_reviews: int = 5
) -> DataFrame:
    """Compute the mean rating and positive share of the distinct reviews containing each word."""
    rated = rated_texts(reviews)
    review_terms = rated.select(
        "rating", explode(array_distinct(text.words("review"))).alias("term")
    )
    per_term = review_terms.groupBy("term").agg(
        count("*").alias("n_reviews"),
        avg("rating").alias("mean_rating"),
        avg(is_positive().cast("int")).alias("positive_share"),
    )
    relative_rating = col("mean_rating") / overall(rated, avg("rating"))
    return per_term.where(col("n_reviews") >= min_reviews).withColumn(
        "relative_rating", relative_rating
    )


def find_collocations(
    reviews: DataFrame, text: TextPreprocessor, min_count: int = 5
) -> DataFrame:
    """Return bigrams with their ``lift``: the observed count over the count expected by chance."""
    words = split("phrase", " ")
    counts = count_phrases(reviews, text.terms("review"), n_words=2)
    bigrams = counts.select(
        words[0].alias("first_term"), words[1].alias("second_term"), "n"
    )
    bigrams = materialize(bigrams).where("first_term <> '' AND second_term <> ''")

    frequent = bigrams.where(col("n") >= min_count)
    for column in ("first_term", "second_term"):
        frequent = join_dimension(
            frequent,
            bigrams.groupBy(column).agg(F.sum("n").alias(f"n_{column}")),
            column,
        )
    expected = col("n_first_term") / overall(bigrams, F.sum("n")) * col("n_second_term")
    return frequent.select(
        "first_term", "second_term", "n", (col("n") / expected).alias("lift")
    )
