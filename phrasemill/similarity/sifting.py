"""Prune dissimilar pairs that include a long vector before fetching weights for each pair.

Long vectors saturate their signatures, so nearly every pair of them passes the signature filter.
Pairs with a long vector are partitioned into tiles, and each vector is shuffled once to every tile
that references it, at four bytes per entry.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, size

from phrasemill.llm import ragged
from phrasemill.llm.tasks import Columns
from phrasemill.operators.blocks import slice_by_cost
from phrasemill.operators.joins import broadcast_if_small, join_dimension, with_suffix
from phrasemill.similarity.buckets import PAIR
from phrasemill.similarity.outlines import BOUND_SLACK
from phrasemill.similarity.pair_tiles import map_pair_tiles
from phrasemill.similarity.suffixes import N_CODES, pack_entries, unpack_entries
from phrasemill.workspace import materialize_as_table

_LONG_FROM_TERMS = 64
_BLOCK_ENTRIES = 2_000_000
_ENTRIES_AT_ONCE = 1 << 16


def sifted(pairs: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Drop materialized ``pairs`` with a long vector whose upper bound is below ``min_cosine``."""
    long_vectors = vectors.where(size("weights") >= _LONG_FROM_TERMS)
    long_vectors = broadcast_if_small(
        long_vectors.select("vector_id", lit(True).alias("is_long"))
    )
    if long_vectors.isEmpty():
        return pairs
    flagged_pairs = pairs
    for side in ("_a", "_b"):
        flagged_pairs = join_dimension(
            flagged_pairs, with_suffix(long_vectors, side), "vector_id" + side, "left"
        )
    both_short = isnull(coalesce("is_long_a", "is_long_b"))
    long_pairs = materialize_as_table(
        flagged_pairs.where(~both_short).select(*pairs.columns).distinct()
    )

    entries = pack_entries("weights")
    process_tile = partial(_filter_by_cosine_bound, min_cosine)
    schema = pairs.schema.toDDL()
    candidate_pairs = map_pair_tiles(
        long_pairs, vectors, entries, [], process_tile, schema, _BLOCK_ENTRIES
    )
    return (
        flagged_pairs.where(both_short)
        .select(*pairs.columns)
        .union(materialize_as_table(candidate_pairs))
    )


def _filter_by_cosine_bound(
    min_cosine: float, pairs: pa.RecordBatch, vectors: pa.RecordBatch
) -> Columns:
    """Keep the pairs whose cosine upper bound reaches ``min_cosine``.

    The bound multiplies each weight of one vector by the other's maximum weight for that term code.
    """
    sizes, entries = ragged.from_lists(vectors["entries"])
    (codes, weights), offsets = unpack_entries(entries), ragged.lengths_to_offsets(
        sizes
    )
    a, b = (pc.index_in(pairs[name], vectors["vector_id"]).to_numpy() for name in PAIR)
    # Densify the longer vector once for all its pairs, so each pair only scans the shorter one.
    a, b = np.where(sizes[a] >= sizes[b], [a, b], [b, a])
    order = np.argsort(a)
    dense_weights = np.zeros(N_CODES)
    bounds = np.empty(len(pairs))
    for start, end in pairwise(ragged.run_offsets(a[order])):
        run = order[start:end]
        left_slice = slice(*offsets[a[run[0]] : a[run[0]] + 2])
        np.maximum.at(dense_weights, codes[left_slice], weights[left_slice])
        for chunk in slice_by_cost(sizes[b[run]], _ENTRIES_AT_ONCE):
            right_rows = b[run[chunk]]
            entry_indices = ragged.concat_ranges(offsets[right_rows], sizes[right_rows])
            starts = ragged.lengths_to_offsets(sizes[right_rows])[:-1]
            bounds[run[chunk]] = np.add.reduceat(
                weights[entry_indices] * dense_weights[codes[entry_indices]], starts
            )
        dense_weights[codes[left_slice]] = 0
    candidate_pairs = pairs.drop_columns("block").filter(
        bounds >= min_cosine - BOUND_SLACK
    )
    return dict(zip(candidate_pairs.column_names, candidate_pairs.columns))
