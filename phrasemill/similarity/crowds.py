"""Filter all pairs in large buckets with tiled matrix products, without creating a row per pair."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    struct,
    xxhash64,
)

from phrasemill.llm.tasks import Columns
from phrasemill.operators.blocks import map_each_block
from phrasemill.operators.joins import join_dimension, with_suffix
from phrasemill.session import task_count
from phrasemill.similarity.buckets import PAIR, Buckets
from phrasemill.similarity.outlines import BOUND_SLACK, SignatureBatch, may_reach
from phrasemill.similarity.search import POSTING_COLUMNS

# Buckets up to this size are cheaper to self-join than to pass to a Python worker.
_MAX_JOIN_BUCKET_SIZE = 128

PairPredicate = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def generate_candidate_pairs(
    postings: DataFrame, min_cosine: float, condition: Column, tile_side: int
) -> DataFrame:
    """Like ``Buckets.pairs`` for ``condition`` and ``may_reach``, with tiles about ``tile_side`` wide."""
    large_buckets = Buckets.of(postings, min(tile_side, _MAX_JOIN_BUCKET_SIZE)).crowded
    unskewed = (
        postings
        if large_buckets is None
        else join_dimension(postings, large_buckets, "bucket", "anti")
    )
    joined_pairs = Buckets(unskewed, None, tile_side).pairs(
        condition & may_reach(min_cosine)
    )
    if large_buckets is None:
        return joined_pairs
    members = join_dimension(postings, large_buckets, "bucket")
    members = members.withColumn("n_parts", ceil(col("size") / tile_side))
    tiled_pairs = generate_large_bucket_pairs(
        members, "bucket", partial(_check_signature_bounds, min_cosine)
    )
    return joined_pairs.union(tiled_pairs.where(condition).select(*PAIR).distinct())


def generate_large_bucket_pairs(
    members: DataFrame, bucket_column: str, predicate: PairPredicate
) -> DataFrame:
    """Return same-bucket pairs that satisfy ``predicate``, with posting columns, smaller id first.

    Each bucket is split into ``n_parts`` blocks, and ``predicate`` returns a boolean matrix for
    any two blocks.
    """
    own_block = pmod(xxhash64("vector_id"), "n_parts")
    other_block = col("other")
    tiled = members.withColumn("other", explode(sequence(lit(0), col("n_parts") - 1)))
    tile = struct(
        bucket_column,
        least(own_block, other_block).alias("row"),
        greatest(own_block, other_block).alias("column"),
    )
    tiled = tiled.withColumns({"block": tile, "side": sign(own_block - other_block)})
    tiled = tiled.drop(bucket_column, "other", "n_parts").repartition(
        task_count(tiled.sparkSession), "block"
    )
    schemas = (
        with_suffix(members.select(*POSTING_COLUMNS), suffix).schema.toDDL()
        for suffix in ("_a", "_b")
    )
    return map_each_block(
        tiled, partial(_filter_tile_pairs, predicate), ", ".join(schemas)
    )


def _filter_tile_pairs(predicate: PairPredicate, tile: pa.RecordBatch) -> Columns:
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    a, b = np.nonzero(predicate(tile.take(left), tile.take(right)))
    # A diagonal tile compares a block with itself, which produces each pair twice.
    is_unique_pair = (left[a] < right[b]) | side.any()
    a = left[a[is_unique_pair]]
    b = right[b[is_unique_pair]]
    ids = tile["vector_id"].take(a), tile["vector_id"].take(b)
    is_less, is_greater = (
        np.asarray(compare(*ids).fill_null(False)) for compare in (pc.less, pc.greater)
    )
    pair_indices = zip(
        ("_a", "_b"), np.where(is_less, [a, b], [b, a])[:, is_less | is_greater]
    )
    return {
        name + suffix: tile[name].take(indices)
        for suffix, indices in pair_indices
        for name in POSTING_COLUMNS
    }


def _check_signature_bounds(
    min_cosine: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    a, b = (SignatureBatch(batch, min_cosine).lengths() for batch in (left, right))
    # Skip pairs that also share the previous bucket, as they were already generated there.
    previous = (
        left["previous"].fill_null(0).to_numpy(),
        right["previous"].fill_null(1).to_numpy(),
    )
    return (a @ b.T >= min_cosine - BOUND_SLACK) & np.not_equal.outer(*previous)
