"""Linear models for review sentiment and rating, as Spark ML pipelines over hashed terms.

The pipelines take the raw ``review`` column and use only built-in stages, so a saved model includes
its preprocessing and loads without this package. Feature hashing keeps the model size independent
of the vocabulary. Each optimiser iteration is a full pass over the reviews, and training runs until
the loss converges.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from phrasemill.functions.expressions import sql_string
from phrasemill.functions.measures import MAX_RATING, MIN_RATING
from phrasemill.functions.text import TextPreprocessor

N_HASH_BUCKETS = 1 << 16

# Partial sums are aggregated in nondeterministic order; rounding hides the floating-point noise.
_PREDICTION_DECIMALS = 6

# Reaching this limit is treated as a convergence failure and raises an error.
_MAX_ITERATIONS = 2000


def build_text_pipeline(
    preprocessor: TextPreprocessor, estimator: Estimator, n_buckets: int
) -> Pipeline:
    """Build a pipeline that hashes ``review`` into binary term features for ``estimator``."""
    clean_text_sql = f"translate(review, {sql_string(preprocessor.punctuation)}, '')"
    stop_words_remover = StopWordsRemover(
        inputCol="tokens",
        outputCol="terms",
        stopWords=list(preprocessor.stop_words),
        locale="en_US",
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {clean_text_sql} AS clean_text FROM __THIS__"
        ),
        Tokenizer(inputCol="clean_text", outputCol="tokens"),
        stop_words_remover,
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_buckets, binary=True
        ),
        estimator,
    ]
    return Pipeline(stages=stages)


def fit_sentiment(
    training: DataFrame,
    preprocessor: TextPreprocessor,
    penalty: float = 0.002,
    tolerance: float = 1e-4,
    n_buckets: int = N_HASH_BUCKETS,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression of ``is_positive`` on ``review``."""
    estimator = LogisticRegression(
        family="binomial", **_ridge_params(penalty, tolerance)
    )
    labelled = training.withColumn("label", col("is_positive").cast("double"))
    return _check_convergence(
        build_text_pipeline(preprocessor, estimator, n_buckets).fit(labelled)
    )


def with_sentiment(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's ``log_odds``, the probability ``p_positive`` and the ``predicted`` label."""
    probability = F.round(vector_to_array(col("probability"))[1], _PREDICTION_DECIMALS)
    return model.transform(reviews).select(
        *reviews.columns,
        vector_to_array(col("rawPrediction"))[1].alias("log_odds"),
        probability.alias("p_positive"),
        (probability >= 0.5).alias("predicted"),
    )


def fit_rating(
    training: DataFrame,
    preprocessor: TextPreprocessor,
    penalty: float = 0.01,
    tolerance: float = 1e-4,
    n_buckets: int = N_HASH_BUCKETS,
) -> PipelineModel:
    """Fit a ridge regression of ``rating`` on ``review``."""
    estimator = LinearRegression(
        labelCol="rating", solver="l-bfgs", **_ridge_params(penalty, tolerance)
    )
    return _check_convergence(
        build_text_pipeline(preprocessor, estimator, n_buckets).fit(training)
    )


def with_predicted_rating(
    reviews: DataFrame, model: PipelineModel, max_error: float = 2.0
) -> DataFrame:
    """Add ``predicted_rating``, clipped to the rating scale, and ``is_mismatch``.

    A review is a mismatch if its ``rating`` differs from the prediction by more than ``max_error``.
    """
    clipped = greatest(least("prediction", lit(MAX_RATING)), lit(MIN_RATING))
    predicted = F.round(clipped, _PREDICTION_DECIMALS)
    return model.transform(reviews).select(
        *reviews.columns,
        predicted.alias("predicted_rating"),
        (F.abs(predicted - col("rating")) > max_error).alias("is_mismatch"),
    )


def _ridge_params(penalty: float, tolerance: float) -> dict[str, object]:
    return {
        "regParam": penalty,
        "standardization": False,
        "tol": tolerance,
        "maxIter": _MAX_ITERATIONS,
    }


def _check_convergence(model: PipelineModel) -> PipelineModel:
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"No convergence in {_MAX_ITERATIONS} steps; try a larger penalty."
        )
    return model
