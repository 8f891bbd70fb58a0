"""Helpers for dense vectors stored as array columns, and for partitioning them into blocks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from phrasemill.llm.ragged import from_lists
from phrasemill.operators.joins import join_dimension


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN component."""
    all_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix with one row per vector."""
    lengths, values = from_lists(vectors)
    return values.reshape(len(lengths), lengths[0])


def compute_block_counts(
    df: DataFrame, keys: Sequence[str], block_rows: int, output_column: str
) -> DataFrame:
    """Compute how many blocks of about ``block_rows`` rows each ``keys`` group needs."""
    return df.groupBy(*keys).agg(ceil(count("*") / block_rows).alias(output_column))


def with_block(
    df: DataFrame, block_counts: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Join ``block_counts`` and add ``block``, the hash of ``id`` modulo ``count_column``."""
    return join_dimension(df, block_counts, keys).withColumn(
        "block", pmod(xxhash64("id"), col(count_column))
    )


def explode_range(count_column: str) -> Column:
    """Generate one row per integer from 0 (inclusive) to ``count_column`` (exclusive)."""
    return explode(sequence(lit(0), col(count_column) - 1))
