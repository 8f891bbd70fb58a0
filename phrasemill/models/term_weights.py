"""Per-term weights for predicting review labels, fitted by L2-regularised logistic regression."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    expr,
    lit,
)

from phrasemill.functions.text import TextPreprocessor
from phrasemill.operators.joins import join_dimension
from phrasemill.operators.matrix import MAX_FREQUENT_TERMS, FrequentTermMatrix
from phrasemill.workspace import materialize, materialize_as_table

# Sentinel term added to every review to represent the intercept. Real terms are never empty.
_INTERCEPT = ""

_MAX_ITERATIONS = 500


def fit_term_weights(
    labelled_df: DataFrame,
    preprocessor: TextPreprocessor,
    min_reviews: int = 5,
    penalty: float = 0.005,
    tolerance: float = 5e-4,
    max_joint_terms: int = MAX_FREQUENT_TERMS,
) -> DataFrame:
    """Fit logistic regression on term presence and return ``term, n_reviews, weight, intercept``.

    Minimises the mean log loss plus ``penalty`` times the sum of squared weights, to within the
    relative ``tolerance``. Single-class input has no minimum, so the result is empty.

    Weights for the ``max_joint_terms`` most frequent terms are broadcast; the rest stay in a
    DataFrame. The two sets are updated alternately until the full gradient confirms convergence.
    """
    terms = array_append(
        array_distinct(preprocessor.words("review")), _INTERCEPT
    ).alias("terms")
    label = col("is_positive").cast("double").alias("label")
    reviews = materialize(labelled_df.select("review_id", label, terms))
    n_reviews, n_positive = reviews.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_reviews) or n_reviews < min_reviews:
        schema = "term string, n_reviews long, weight double, intercept double"
        return labelled_df.sparkSession.createDataFrame([], schema)

    review_terms = reviews.selectExpr(
        "review_id", "label", "explode(terms) AS term", "1D AS weight"
    )
    frequencies = review_terms.groupBy("term").agg(count("*").alias("frequency"))
    eligible_terms = frequencies.where(col("frequency") >= min_reviews)
    matrix = FrequentTermMatrix.build(
        review_terms, ["review_id", "label"], eligible_terms, max_joint_terms
    )
    rare_df = matrix.vocabulary.where(col("column") >= matrix.width)
    rare_df = rare_df.selectExpr("term", "0D AS weight")
    review_terms = review_terms.drop("weight")
    objective = _LogisticObjective(n_reviews, penalty, tolerance)
    coefficients = np.zeros(matrix.width)
    coefficients[0] = math.log(n_positive / (n_reviews - n_positive))
    while True:
        offsets = (
            join_dimension(review_terms, rare_df, "term")
            .groupBy("review_id")
            .agg(F.sum("weight").alias("offset"))
        )
        rows = materialize(
            matrix.rows.join(offsets, "review_id", "left").fillna(0, ["offset"])
        )
        coefficients, gradient = objective.frequent_words(
            replace(matrix, rows=rows), coefficients
        )
        frequent_df = matrix.by_term(coefficients[:, None]).select(
            "term", col("values")[0].alias("weight")
        )
        rare_df = materialize_as_table(
            objective.rare_words(review_terms, frequent_df, rare_df)
        )
        sums = rare_df.selectExpr(
            "nvl(sum(slope * slope), 0)", "nvl(sum(weight * weight), 0)"
        ).first()
        if objective.is_close(
            gradient @ gradient + sums[0], coefficients[1:] @ coefficients[1:] + sums[1]
        ):
            break
        rare_df = rare_df.selectExpr("term", "weight - slope / curvature AS weight")

    vocabulary = matrix.vocabulary.where(col("term") != _INTERCEPT)
    review_counts = vocabulary.select("term", col("frequency").alias("n_reviews"))
    weights = frequent_df.union(rare_df.select("term", "weight"))
    return review_counts.join(weights, "term").withColumn(
        "intercept", lit(float(coefficients[0]))
    )


@dataclass(frozen=True)
class _LogisticObjective:
    n_reviews: int
    penalty: float
    tolerance: float

    def is_close(
        self, squared_gradient_norm: float, squared_weight_norm: float
    ) -> bool:
        """Return whether the objective is within the relative tolerance of its minimum.

        The penalty's curvature bounds the optimality gap, and its value bounds the minimum.
        """
        optimality_gap = squared_gradient_norm / (4 * self.penalty)
        return optimality_gap <= max(
            self.tolerance * self.penalty * squared_weight_norm, 1e-14
        )

    def frequent_words(
        self, matrix: FrequentTermMatrix, initial_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit the frequent terms to half the tolerance and return their weights and gradient.

        Both arrays are indexed by matrix column. Column 0 is the intercept.

        Spark ML's ``LogisticRegression`` scales every feature to unit variance internally. With
        rare terms and an unscaled penalty, it needs hundreds of passes as the data grows. Without
        scaling, the penalty keeps the problem well conditioned and about a dozen passes suffice.
        """

        def compute_residuals(margins: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
            margins = margins + batch["offset"].to_numpy()
            return (1 + np.tanh(margins / 2)) / 2 - batch["label"].to_numpy()

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            gradient = (
                matrix.sweep(weights[:, None], compute_residuals)[:, 0] / self.n_reviews
            )
            gradient[1:] += 2 * self.penalty * weights[1:]
            return gradient

        return _minimise_lbfgs(
            compute_gradient,
            lambda w, g: self.is_close(2 * g @ g, w[1:] @ w[1:]),
            initial_weights,
        )

    def rare_words(
        self, review_terms: DataFrame, frequent_df: DataFrame, rare_df: DataFrame
    ) -> DataFrame:
        """Return each rare term's gradient (``slope``) and an upper bound on its ``curvature``.

        The bound makes it safe to update all rare-term weights simultaneously.
        """
        rare_terms = join_dimension(review_terms, rare_df, "term").withColumn(
            "is_rare", lit(1)
        )
        weighted_terms = review_terms.join(frequent_df, "term").unionByName(
            rare_terms, allowMissingColumns=True
        )
        predictions = weighted_terms.groupBy("review_id").agg(
            expr("1 / (1 + exp(-sum(weight))) AS p"), count("is_rare").alias("n_rare")
        )
        l2_factor = 2 * self.penalty
        return (
            join_dimension(rare_terms, predictions, "review_id")
            .groupBy("term", "weight")
            .agg(
                (
                    expr("sum(p - label)") / self.n_reviews + l2_factor * col("weight")
                ).alias("slope"),
                (F.sum("n_rare") / (4 * self.n_reviews) + l2_factor).alias("curvature"),
            )
        )


def _minimise_lbfgs(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    has_converged: Callable[[np.ndarray, np.ndarray], bool],
    point: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a convex function with L-BFGS (Nocedal, 1980), backtracking on large overshoots."""
    gradient = gradient_fn(point)
    history = deque(maxlen=20)
    for _ in range(_MAX_ITERATIONS):
        if has_converged(point, gradient):
            return point, gradient
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        descent = -gradient @ direction
        while (
            ascent := (next_gradient := gradient_fn(point + direction)) @ direction
        ) > descent / 2:
            direction = direction * descent / (descent + ascent)
            descent = -gradient @ direction
        history.append((direction, next_gradient - gradient))
        point, gradient = point + direction, next_gradient
    raise ArithmeticError(
        f"The fit did not converge in {_MAX_ITERATIONS} steps; try a larger penalty."
    )
