"""Cluster posts into themes with spherical k-means (Dhillon and Modha, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from phrasemill.functions.expressions import array_literal
from phrasemill.functions.measures import round_score
from phrasemill.models.term_space import TermSpace
from phrasemill.operators.matrix import column_sums
from phrasemill.operators.ranking import top_k
from phrasemill.workspace import cached, materialize_as_table


@dataclass(frozen=True)
class Themes:
    """Result of clustering posts into themes.

    ``assignments`` has ``post_id, theme, score``; ``sums`` has each term's weight per theme.
    """

    assignments: DataFrame
    sums: DataFrame

    def summary(self, n_terms: int = 10) -> DataFrame:
        """Return each theme's size (``n_posts``) and top centroid ``terms``, ranked by weight."""
        weights = self.sums.select(
            "term", posexplode("values").alias("theme", "weight")
        )
        order = [round_score("weight").desc(), "term"]
        top_terms = top_k(
            weights.where("weight > 0 AND term <> ''"), ["theme"], order, n_terms
        )
        terms = sort_array(collect_list(struct("rank", "term")))["term"].alias("terms")
        sizes = self.assignments.groupBy("theme").agg(count("*").alias("n_posts"))
        return sizes.join(
            top_terms.groupBy("theme").agg(terms), "theme", "left"
        ).orderBy("theme")


def fit_themes(
    space: TermSpace,
    n_themes: int = 12,
    tolerance: float = 0.01,
    max_reassignment_rate: float = 0.05,
    seed: int = 0,
) -> Themes:
    """Cluster posts into themes; ``score`` is a post's cosine similarity to its assigned centroid.

    Every iteration uses all terms. Rare terms bias a post towards its current theme, so the fit
    uses leave-one-out centroids for as long as the total score improves by the relative
    ``tolerance``. Standard k-means iterations follow, until the fraction of posts with a closer
    centroid than their own is at most ``max_reassignment_rate``.
    """
    with cached(space.matrix.rows):
        return _fit_until_converged(
            space, n_themes, tolerance, max_reassignment_rate, seed
        )


def _fit_until_converged(
    space: TermSpace,
    n_themes: int,
    tolerance: float,
    max_reassignment_rate: float,
    seed: int,
) -> Themes:
    # Initialise with random directions: single posts are too sparse to seed balanced clusters.
    state = space.times_random(n_themes, seed).select(
        "vector_id", _argmax("values").alias("theme")
    )
    state = materialize_as_table(state)
    membership = expr(f"transform(sequence(0, {n_themes - 1}), t -> double(t = theme))")
    leave_one_out, total_score = True, 0.0
    while True:
        sums = space.transposed_times(state.withColumn("values", membership), n_themes)
        sums = materialize_as_table(sums)
        squared_norms = column_sums(sums, n_themes, power=2)
        previous_score = total_score
        total_score = np.sqrt(squared_norms).sum()
        leave_one_out &= total_score > previous_score * (1 + tolerance)

        cosines = _centroid_cosines(
            squared_norms, col("copies") if leave_one_out else lit(0)
        )
        assigned_cosine = col("cosines")[col("theme")]
        dot_products = space.times(sums, n_themes, carried=state)
        state = materialize_as_table(
            dot_products.withColumn("cosines", cosines).select(
                "vector_id",
                "copies",
                "theme",
                least(assigned_cosine, lit(1.0)).alias("score"),
                _argmax("cosines").alias("closest"),
                (
                    round_score(array_max("cosines")) > round_score(assigned_cosine)
                ).alias("would_move"),
            )
        )
        if not leave_one_out:
            reassignment_rate = state.selectExpr(
                "sum(if(would_move, copies, 0)) / sum(copies)"
            ).first()[0]
            if reassignment_rate is None or reassignment_rate <= max_reassignment_rate:
                return Themes(
                    space.per_post(state.select("vector_id", "theme", "score")), sums
                )
        state = state.select("vector_id", col("closest").alias("theme"))


def _centroid_cosines(squared_norms: np.ndarray, excluded_copies: Column) -> Column:
    """Convert a unit vector's dot products with the cluster sums to cosine similarities.

    The vector is first subtracted ``excluded_copies`` times from its own cluster's sum.
    """
    squared_norms_col = array_literal(squared_norms, "double")

    def to_cosine(dot_product: Column, theme: Column) -> Column:
        n = when(theme == col("theme"), excluded_copies).otherwise(0)
        squared_norm = squared_norms_col[theme] - 2 * n * dot_product + n * n
        return when(
            squared_norm > 1e-9 * squared_norms_col[theme],
            (dot_product - n) / sqrt(squared_norm),
        ).otherwise(0.0)

    return transform("values", to_cosine)


def _argmax(values: str) -> Column:
    """Return the index of the largest element of ``values``.

    Near ties resolve to the lowest index, so equal vectors get the same result.
    """
    rounded = transform(values, lambda value: round_score(value))
    return (array_position(rounded, array_max(rounded)) - 1).cast("int")
