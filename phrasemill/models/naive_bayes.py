"""Naive Bayes sentiment classifier, trained by counting phrases and applied with a table join.

Training data needs ``review_id``, ``is_positive`` and ``review`` columns, with one row per review.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    log,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from phrasemill.functions.expressions import array_literal
from phrasemill.functions.measures import round_score
from phrasemill.functions.text import TextPreprocessor, ngrams
from phrasemill.models.evaluation import N_FOLDS, compute_binary_metrics, fold
from phrasemill.operators.joins import join_dimension, overall
from phrasemill.operators.phrases import explode_phrases
from phrasemill.operators.ranking import top_k
from phrasemill.operators.relational import union_all
from phrasemill.reports.review_phrases import pivot_counts_by_label
from phrasemill.sources.store import TableStore
from phrasemill.workspace import materialize


@dataclass(frozen=True)
class NaiveBayes:
    """A saved multinomial model over phrases of ``n_words`` terms, with add-one smoothing."""

    store: TableStore
    text: TextPreprocessor
    n_words: int
    prior_log_odds: float

    @staticmethod
    def train(
        labelled: DataFrame, preprocessor: TextPreprocessor, n_words: int, path: str
    ) -> None:
        """Count phrases per label, and save the model with its preprocessing settings."""
        counts = materialize(pivot_counts_by_label(labelled, preprocessor, n_words))
        positive = col("n_positive") + 1
        negative = col("n_negative") + 1
        log_likelihood_ratio = log(
            positive / negative * overall(counts, F.sum(negative) / F.sum(positive))
        )
        settings = labelled.agg(
            count_if("is_positive").alias("n_positive"),
            count_if(~col("is_positive")).alias("n_negative"),
            lit(n_words).alias("n_words"),
            lit(preprocessor.punctuation).alias("punctuation"),
            array_literal(preprocessor.stop_words, "string").alias("stop_words"),
        )
        tables = {
            "phrases": counts.withColumn("evidence", log_likelihood_ratio),
            "settings": settings,
        }
        TableStore(labelled.sparkSession, path).replace(
            tables, keys={"phrases": ["phrase"]}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        """Load the model most recently saved at ``path``."""
        store = TableStore(spark, path)
        settings = store.read("settings").first()
        preprocessor = TextPreprocessor(
            settings.punctuation, tuple(settings.stop_words)
        )
        prior = math.log((settings.n_positive + 1) / (settings.n_negative + 1))
        return cls(store, preprocessor, settings.n_words, prior)

    def predict(
        self, df: DataFrame, keys: Sequence[str], text_column: str
    ) -> DataFrame:
        """Return ``*keys, n_known, log_odds, is_positive`` for each row. ``keys`` must be unique.

        ``n_known`` counts occurrences of phrases seen in training; out-of-vocabulary phrases do not
        affect the score. Null text gives null predictions.
        """
        phrases = explode_phrases(df, self.text.terms(text_column), keys, self.n_words)
        model = self.store.read_for("phrases", phrases, ["phrase"]).select(
            "phrase", "evidence"
        )
        matched_phrases = join_dimension(phrases, model, "phrase").select(
            *keys, "evidence", lit(1).alias("n_known")
        )
        has_text = isnotnull(text_column)
        priors = df.select(
            *keys,
            when(has_text, self.prior_log_odds).alias("evidence"),
            when(has_text, 0).alias("n_known"),
        )
        return (
            union_all(matched_phrases, priors)
            .groupBy(*keys)
            .agg(
                F.sum("n_known").cast("int").alias("n_known"),
                F.sum("evidence").alias("log_odds"),
            )
            .withColumn("is_positive", round_score("log_odds") >= 0)
        )


def cross_validate_ngram_sizes(
    labelled: DataFrame,
    preprocessor: TextPreprocessor,
    ngram_sizes: Sequence[int] = (1, 2, 3),
    n_folds: int = N_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate each n-gram size, returning ``n_words, n_reviews, accuracy, auc, is_best``."""
    scores = score_out_of_fold(labelled, preprocessor, ngram_sizes, n_folds, seed)
    all_sizes = explode(array_literal(ngram_sizes, "int")).alias("n_words")
    fold_metrics = union_all(
        compute_binary_metrics(scores, ["n_words", "fold"]),
        labelled.sparkSession.range(1).select(all_sizes),
    )
    mean_metrics = fold_metrics.groupBy("n_words").agg(
        zeroifnull(F.sum("n")).alias("n_reviews"),
        round_score(avg("accuracy")).alias("accuracy"),
        round_score(avg("auc")).alias("auc"),
    )
    ranked = top_k(mean_metrics, [], [desc("auc"), "n_words"], len(ngram_sizes))
    return ranked.withColumn("is_best", col("rank") == 1).drop("rank")


def score_out_of_fold(
    labelled: DataFrame,
    preprocessor: TextPreprocessor,
    ngram_sizes: Sequence[int],
    n_folds: int = N_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Compute each review's ``log_odds`` per n-gram size, using a model fit on the other folds.

    Each model counts the reviews that contain each phrase. Counts are additive, so one aggregation
    covers all folds: each fold's model uses the total counts excluding that fold.
    """
    keys = ["review_id", "is_positive", "fold"]
    reviews = labelled.withColumn("fold", fold("review_id", seed, n_folds))
    reviews = materialize(
        reviews.select(*keys, preprocessor.terms("review").alias("terms"))
    )
    ngrams_by_size = create_map(
        *(
            column
            for n in ngram_sizes
            for column in (lit(n), array_distinct(ngrams("terms", n)))
        )
    )
    phrase_lists = materialize(
        reviews.select(*keys, explode(ngrams_by_size).alias("n_words", "phrases"))
    )
    review_phrases = phrase_lists.select(
        *keys, "n_words", explode("phrases").alias("phrase")
    )

    prior = transform("counts", lambda n: log((n.positive + 1) / (n.negative + 1)))
    priors = reviews.agg(_out_of_fold_counts(n_folds)).select(prior).scalar()
    contributions = union_all(
        join_dimension(
            review_phrases,
            _fit_fold_models(review_phrases, n_folds),
            ["n_words", "phrase"],
        ),
        phrase_lists.withColumn("evidence", priors),
    )
    return contributions.groupBy(*keys, "n_words").agg(
        expr("sum(evidence[fold]) AS log_odds")
    )


def _out_of_fold_counts(n_folds: int) -> Column:
    """Build the ``counts`` aggregate: for each fold, the row count per label in the other folds."""

    def count_excluding_fold(held_out: int) -> Column:
        return struct(
            expr(f"count_if(fold <> {held_out} AND is_positive) AS positive"),
            expr(f"count_if(fold <> {held_out} AND NOT is_positive) AS negative"),
        )

    return array(*map(count_excluding_fold, range(n_folds))).alias("counts")


def _fit_fold_models(review_phrases: DataFrame, n_folds: int) -> DataFrame:
    """Compute per-fold log-likelihood ratios (``evidence``) for each ``n_words`` and ``phrase``.

    Only phrases that occur in more than one fold are returned.
    """

    def smooth_counts(n: Column) -> Column:
        smoothed = struct(
            (n.positive + 1).alias("positive"), (n.negative + 1).alias("negative")
        )
        return when(n.positive + n.negative > 0, smoothed)

    counts = review_phrases.groupBy("n_words", "phrase").agg(
        _out_of_fold_counts(n_folds)
    )
    counts = materialize(
        counts.withColumn("counts", transform("counts", smooth_counts))
    )

    ratio_exprs = (
        f"sum(counts[{i}].negative) / sum(counts[{i}].positive)" for i in range(n_folds)
    )
    class_ratios = counts.groupBy("n_words").agg(
        array(*map(expr, ratio_exprs)).alias("balances")
    )
    log_likelihood_ratios = zip_with(
        "counts", "balances", lambda n, ratio: log(n.positive / n.negative * ratio)
    )
    # A phrase that occurs in just one fold is out of vocabulary for the model scoring that fold.
    multi_fold_counts = counts.where(forall("counts", lambda n: n.isNotNull()))
    counts_with_ratios = multi_fold_counts.join(broadcast(class_ratios), "n_words")
    return counts_with_ratios.select(
        "n_words", "phrase", log_likelihood_ratios.alias("evidence")
    )
