"""Train/test splits, cross-validation folds and evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from phrasemill.functions.measures import round_score
from phrasemill.operators.ranking import number_rows

N_FOLDS = 5


def fold(id_column: str, seed: int = 0, n_folds: int = N_FOLDS) -> Column:
    """Assign a zero-based fold by hashing the id and seed, independent of the partitioning."""
    return pmod(xxhash64(lit(seed), id_column), lit(n_folds)).cast("int")


def assign_test_split(df: DataFrame, id_column: str, seed: int = 0) -> DataFrame:
    """Add ``is_test``, true for a random 20% of rows unless that would leave no training rows."""
    split = df.withColumn("is_test", fold(id_column, seed) == 0)
    if split.where("NOT is_test").isEmpty():
        return df.withColumn("is_test", lit(False))
    return split


def compute_binary_metrics(
    predictions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix, ``accuracy`` and ``auc`` per group.

    The input needs ``log_odds`` and ``is_positive`` columns. The AUC is exact: it is derived from
    the ranks of the positive rows (Mann and Whitney, 1947), which are computed using range
    partitioning. It is null for groups with only one class.
    """
    scores = predictions.select(
        *group_keys, "is_positive", round_score("log_odds").alias("level")
    )
    tie_groups = number_rows(scores, [*group_keys, "level"], "place").groupBy(
        *group_keys, "level"
    )
    tie_groups = tie_groups.agg(
        count_if("is_positive").alias("positives"),
        count_if(~col("is_positive")).alias("negatives"),
        avg("place").alias("middle"),
        F.min("place").alias("start"),
    )
    n_positive = F.sum("positives").cast("double")
    u_statistic = expr("sum(positives * middle)") - n_positive * (
        F.min("start") + (n_positive - 1) / 2
    )
    metrics = tie_groups.groupBy(*group_keys).agg(
        expr("sum(positives + negatives) AS n"),
        expr("sum(if(level >= 0, positives, 0)) AS true_positives"),
        expr("sum(if(level >= 0, negatives, 0)) AS false_positives"),
        expr("sum(if(level >= 0, 0, negatives)) AS true_negatives"),
        expr("sum(if(level >= 0, 0, positives)) AS false_negatives"),
        try_divide(u_statistic, n_positive * F.sum("negatives")).alias("auc"),
    )
    return metrics.withColumn("accuracy", expr("(true_positives + true_negatives) / n"))
