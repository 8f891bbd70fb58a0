"""Compare long vectors using matrix multiplication over bounded-size tiles.

Long texts almost always share several prefix terms and saturate their signatures, so bucketing
would compare the same pair many times without ever pruning it. Tiling compares each pair once and
emits it only if a bound over all its entries reaches the threshold. The compute cost is quadratic
in the number of long vectors.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, greatest, size

from phrasemill.llm import ragged
from phrasemill.operators.blocks import slice_by_cost
from phrasemill.operators.joins import join_dimension, with_suffix
from phrasemill.similarity.buckets import TILE_SIDE
from phrasemill.similarity.crowds import generate_large_bucket_pairs
from phrasemill.similarity.search import POSTING_COLUMNS
from phrasemill.similarity.suffixes import (
    N_CODES,
    MAX_TERMS,
    pack_entries,
    unpack_entries,
)
from phrasemill.workspace import materialize_as_table

# With up to this many long vectors, pairing them within their bucket is cheaper than tiling.
FEW_LONG = 4

_BLOCK_ENTRIES = 1_000_000
_PRODUCTS_AT_ONCE = 1 << 18

# A term code gets a dense matrix column if more than this fraction of a tile's pairs share it.
_DENSE_SHARE = 1 / 400
_MAX_DENSE_CODES = 2048

# Tolerance that exceeds the float32 rounding error of a sum over all codes.
_SLACK = 5e-3


def find_long_vector_candidates(
    vectors: DataFrame, bucket_keys: Column, min_cosine: float, blocking_key: Column
) -> DataFrame:
    """Return candidate pairs among long vectors in buckets with more than ``FEW_LONG`` of them.

    Each row has the posting columns of both vectors, smaller id first.
    """
    long_vectors = vectors.where(size("weights") > MAX_TERMS).select(
        *POSTING_COLUMNS,
        blocking_key.alias("arena"),
        bucket_keys.alias("buckets"),
        pack_entries("weights").alias("entries"),
    )
    long_vectors = materialize_as_table(long_vectors)
    empty_sides = [
        with_suffix(long_vectors.select(*POSTING_COLUMNS).limit(0), side)
        for side in ("_a", "_b")
    ]
    empty_pairs = empty_sides[0].crossJoin(empty_sides[1])
    if long_vectors.count() <= FEW_LONG:
        return empty_pairs

    postings = long_vectors.select("vector_id", explode("buckets").alias("bucket"))
    large_buckets = postings.groupBy("bucket").count().where(col("count") > FEW_LONG)
    members = (
        join_dimension(postings, large_buckets, "bucket", "semi")
        .select("vector_id")
        .distinct()
    )
    members = materialize_as_table(
        join_dimension(long_vectors.drop("buckets"), members, "vector_id")
    )
    n_parts = greatest(count("*") / TILE_SIDE, F.sum(size("entries")) / _BLOCK_ENTRIES)
    with_part_counts = join_dimension(
        members, members.groupBy("arena").agg(ceil(n_parts).alias("n_parts")), "arena"
    )
    return materialize_as_table(
        generate_large_bucket_pairs(
            with_part_counts, "arena", partial(_check_entry_bounds, min_cosine)
        )
    )


def _check_entry_bounds(
    min_cosine: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    bounds = _cosine_upper_bounds(
        _CodeNorms.of(left["entries"]), _CodeNorms.of(right["entries"])
    )
    return bounds >= min_cosine * (1 - _SLACK)


class _CodeNorms(NamedTuple):
    """Sparse L2 norms per vector and term code, sorted by code."""

    n_vectors: int
    codes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, packed: pa.ListArray) -> _CodeNorms:
        sizes, entries = ragged.from_lists(packed)
        codes, weights = unpack_entries(entries)
        flat_indices, inverse = np.unique(
            codes * len(sizes) + ragged.owners(sizes), return_inverse=True
        )
        norms = np.sqrt(np.bincount(inverse, weights * weights)).astype(np.float32)
        return cls(len(sizes), *np.divmod(flat_indices, len(sizes)), norms)

    def dense(self, is_dense: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.n_vectors, is_dense.sum()), np.float32)
        mask = is_dense[self.codes]
        matrix[self.owners[mask], np.cumsum(is_dense)[self.codes[mask]] - 1] = (
            self.lengths[mask]
        )
        return matrix


def _cosine_upper_bounds(left: _CodeNorms, right: _CodeNorms) -> np.ndarray:
    """Bound each cosine, using a dense product for frequent codes and a sparse one for the rest."""
    bounds = np.empty((left.n_vectors, right.n_vectors), np.float32)
    right_counts = np.bincount(right.codes, minlength=N_CODES)
    pairs_per_code = np.bincount(left.codes, minlength=N_CODES) * right_counts
    is_dense = pairs_per_code > max(
        _DENSE_SHARE * bounds.size, np.sort(pairs_per_code)[-_MAX_DENSE_CODES]
    )
    np.matmul(left.dense(is_dense), right.dense(is_dense).T, out=bounds)

    starts = ragged.lengths_to_offsets(right_counts)[left.codes]
    counts = (right_counts * ~is_dense)[left.codes]
    for chunk in slice_by_cost(counts, _PRODUCTS_AT_ONCE):
        right_indices = ragged.concat_ranges(starts[chunk], counts[chunk])
        flat_indices = (
            np.repeat(left.owners[chunk] * right.n_vectors, counts[chunk])
            + right.owners[right_indices]
        )
        products = (
            np.repeat(left.lengths[chunk], counts[chunk]) * right.lengths[right_indices]
        )
        np.add.at(bounds.ravel(), flat_indices, products)
    return bounds
