"""Approximate aggregates that shuffle fixed-size sketches instead of the values themselves."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    isnotnull,
    spark_partition_id,
    when,
    xxhash64,
)

from phrasemill.functions.expressions import ColumnOrName, as_column

# 2^13 registers give distinct counts a standard error of about 1%.
_REGISTER_BITS = 13

# A frequent-items sketch tracking m items over n rows overcounts by at most this factor * n / m.
_OVERESTIMATE_FACTOR = 3.5

# Pre-merge sketches in this many salt buckets so that no single task has to read all of them.
_MERGE_SALT_BUCKETS = 256


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values to a HyperLogLog sketch, which ``hll_union_agg`` can merge."""
    hashed = when(as_column(value).isNotNull(), xxhash64(value))
    return hll_sketch_agg(hashed, _REGISTER_BITS)


def frequent_items(
    df: DataFrame, item_col: str, by: Sequence[str], min_share: float
) -> DataFrame:
    """Find the items that make up more than ``min_share`` of their group's rows, in one pass.

    Each item is returned with ``n_estimate`` and the group's exact ``total``. There are no false
    negatives, items with a share below ``min_share / 2`` are never returned, and the estimation
    error is less than ``total * min_share / 2``.
    """
    max_items_tracked = math.ceil(2 * _OVERESTIMATE_FACTOR / min_share) + 1
    top_k = math.ceil(2 / min_share)
    salted_groups = df.withColumn(
        "_lane", spark_partition_id() % _MERGE_SALT_BUCKETS
    ).groupBy(*by, "_lane")
    partial_sketches = salted_groups.agg(
        expr(f"approx_top_k_accumulate(`{item_col}`, {max_items_tracked}) AS sketch"),
        count(item_col).alias("n"),
    )
    merged_sketches = partial_sketches.groupBy(*by).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("total"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    candidates = merged_sketches.select(
        *by, estimates.alias(item_col, "n_estimate"), "total"
    )
    return candidates.where(
        isnotnull(item_col) & (col("n_estimate") >= col("total") * min_share)
    )
