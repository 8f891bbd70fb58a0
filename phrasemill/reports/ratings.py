"""Rating statistics per product and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    stddev_samp,
    when,
)

from phrasemill.functions.measures import is_positive, is_valid_rating, utc_date
from phrasemill.operators.relational import union_all, where_not_null
from phrasemill.operators.versions import deduplicate


def summarize_by_product(reviews: DataFrame) -> DataFrame:
    """Compute rating statistics and the positive share per product over deduplicated reviews.

    Out-of-range ratings are treated as null. Reviews with a null ``product_id`` form one group.
    """
    deduplicated = _clean_ratings(reviews, "product_id", "reviewer_id")
    return deduplicated.groupBy("product_id").agg(
        count("*").alias("n_reviews"),
        count_distinct("reviewer_id").alias("n_reviewers"),
        count("rating").alias("n_rated"),
        avg("rating").alias("mean_rating"),
        stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        avg(is_positive().cast("int")).alias("positive_share"),
    )


def summarize_by_day(reviews: DataFrame) -> DataFrame:
    """Compute review counts and the mean rating per UTC date over deduplicated reviews.

    Out-of-range ratings are treated as null. ``reviews`` may be a batch or streaming DataFrame.
    """
    dated = reviews.withColumn("review_date", utc_date("reviewed_at"))
    return (
        _clean_ratings(dated, "review_date")
        .groupBy("review_date")
        .agg(
            count("*").alias("n_reviews"),
            count("rating").alias("n_rated"),
            count_if(is_positive()).alias("n_positive"),
            avg("rating").alias("mean_rating"),
        )
    )


def compute_sentiment_shift(reviews: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute each product's positive share in reviews and feedback, and the ``shift`` between them.

    ``feedback`` must have one row per comment, with ``product_id`` and a predicted ``is_positive``.
    Only distinct reviews with a rating and text are counted. A share over zero rows is null.
    """
    label = is_positive().cast("int").alias("review")
    rated = where_not_null(reviews, "rating", "review").select(
        "review_id", "product_id", label
    )
    prediction = col("is_positive").cast("int").alias("feedback")
    classified = where_not_null(feedback, "is_positive").select(
        "product_id", prediction
    )
    sentiments = where_not_null(union_all(rated.distinct(), classified), "product_id")
    shares = sentiments.groupBy("product_id").agg(
        count("review").alias("n_reviews"),
        count("feedback").alias("n_feedback"),
        avg("review").alias("review_share"),
        avg("feedback").alias("feedback_share"),
    )
    return shares.withColumn("shift", col("feedback_share") - col("review_share"))


def _clean_ratings(reviews: DataFrame, *columns: str) -> DataFrame:
    valid_rating = when(is_valid_rating(), col("rating")).alias("rating")
    return deduplicate(
        reviews.select("review_id", *columns, valid_rating), ["review_id"]
    )
