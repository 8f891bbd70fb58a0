"""Jobs that train and evaluate a model, then publish ``predictions`` and test ``metrics``."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from phrasemill.functions.text import TextPreprocessor
from phrasemill.models import linear
from phrasemill.models.attribution import AuthorModel, accuracy_by_author
from phrasemill.models.evaluation import compute_binary_metrics, assign_test_split
from phrasemill.operators.joins import overall
from phrasemill.reports.post_phrases import authored
from phrasemill.reports.review_phrases import labelled_texts, rated_texts
from phrasemill.sources.store import TableStore
from phrasemill.workspace import materialize


class EmptyTrainingSetError(ValueError):
    """No review has both a usable rating and a text."""


def train_sentiment(
    reviews: DataFrame, preprocessor: TextPreprocessor, output_path: str, seed: int = 0
) -> TableStore:
    """Train and save a binary sentiment classifier, then predict with the reloaded model.

    The metrics contain accuracy, ROC AUC and confusion matrix counts for the training and test
    sets, plus the ``model_path``.
    """
    split_df = _split_reviews(labelled_texts(reviews).distinct(), seed)
    model_path = f"{output_path.rstrip('/')}/model-{uuid.uuid4().hex[:12]}"
    linear.fit_sentiment(split_df.where("NOT is_test"), preprocessor).save(model_path)
    model = PipelineModel.load(model_path)
    predictions = materialize(linear.with_sentiment(split_df, model).drop("review"))
    metrics = compute_binary_metrics(predictions, ["is_test"]).withColumn(
        "model_path", lit(model_path)
    )
    return _publish(predictions.drop("log_odds"), metrics, output_path)


def load_sentiment_model(spark: SparkSession, output_path: str) -> PipelineModel:
    """Load the model from the latest successful ``train_sentiment`` run in ``output_path``."""
    return PipelineModel.load(
        TableStore(spark, output_path).read("metrics").first().model_path
    )


def train_rating(
    reviews: DataFrame, preprocessor: TextPreprocessor, output_path: str, seed: int = 0
) -> TableStore:
    """Train a model to predict ratings from text, and flag ratings that contradict their text.

    The metrics compare the test ``rmse`` with a baseline that always predicts the training mean.
    """
    split_df = _split_reviews(rated_texts(reviews), seed)
    train_df = split_df.where("NOT is_test")
    model = linear.fit_rating(train_df, preprocessor)
    predictions = materialize(
        linear.with_predicted_rating(split_df, model).drop("review")
    )
    test_predictions = predictions.where("is_test").withColumn(
        "mean", overall(train_df, avg("rating"))
    )
    metrics = test_predictions.selectExpr(
        "count(*) AS n_reviews",
        "sqrt(avg(pow(predicted_rating - rating, 2))) AS rmse",
        "sqrt(avg(pow(mean - rating, 2))) AS rmse_of_training_mean",
    )
    return _publish(predictions, metrics, output_path)


def train_attribution(
    posts: DataFrame, preprocessor: TextPreprocessor, output_path: str, seed: int = 0
) -> TableStore:
    """Train a model to predict each post's author from its text, and report test accuracy."""
    authored_posts = materialize(authored(posts).select("post_id", "handle", "text"))
    split_df = assign_test_split(authored_posts, "post_id", seed)
    model = AuthorModel.fit(split_df.where("NOT is_test"), preprocessor)
    predictions = materialize(model.predict(split_df).drop("text"))
    return _publish(
        predictions, accuracy_by_author(predictions.where("is_test")), output_path
    )


def _split_reviews(valid_reviews: DataFrame, seed: int) -> DataFrame:
    valid_reviews = materialize(valid_reviews)
    if valid_reviews.isEmpty():
        raise EmptyTrainingSetError(EmptyTrainingSetError.__doc__)
    return assign_test_split(valid_reviews, "review_id", seed)


def _publish(
    predictions: DataFrame, metrics: DataFrame, output_path: str
) -> TableStore:
    store = TableStore(predictions.sparkSession, output_path)
    store.replace({"predictions": predictions, "metrics": metrics})
    return store
