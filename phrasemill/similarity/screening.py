"""Generate and filter the pairs of normal-sized buckets inside tasks, emitting only candidates.

Each posting is shuffled once, no matter how often its bucket is split. Buckets that are too large
for a task, or that contain many near-duplicates, are deferred intact to tiled pair generation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from phrasemill.llm import ragged
from phrasemill.llm.tasks import Columns, map_groups
from phrasemill.operators.blocks import slice_by_cost
from phrasemill.operators.joins import (
    broadcast_if_small,
    join_dimension,
    prefilter_by_bitmap,
    with_suffix,
)
from phrasemill.similarity.buckets import PAIR, Buckets
from phrasemill.similarity.outlines import may_reach
from phrasemill.similarity.search import POSTING_COLUMNS
from phrasemill.workspace import materialize_as_table

# Maximum bucket size that a task handles, as a multiple of the tile side.
_TILES_PER_BUCKET = 64
_VECTORS_PER_TASK = 100_000
_PAIR_BATCH_SIZE = 1 << 15


class ComparisonPlan(NamedTuple):
    """The row pairs to compare within a batch.

    Each element of ``rows`` skips the next ``skipped`` elements and is compared with the following
    ``partners`` elements. ``is_likely`` is the predicate applied to those pairs. Buckets containing
    a row in ``crowded`` are deferred.
    """

    rows: np.ndarray
    partners: np.ndarray
    is_likely: Callable[[np.ndarray, np.ndarray], np.ndarray]
    crowded: np.ndarray
    skipped: np.ndarray | int = 0


@dataclass(frozen=True)
class ScreeningResult(Buckets):
    """The deferred buckets, plus the candidate pairs (``likely``) from all other buckets.

    Each pair has the posting columns of both vectors, smaller id first, and may be duplicated.
    ``sift`` takes a materialized pair table and prunes false positives of the signature filter.
    """

    likely: DataFrame
    sift: Callable[[DataFrame], DataFrame] | None = None

    def candidates(self, min_cosine: float, pair_filter: Column) -> DataFrame:
        """Union the pairs of screened and deferred buckets, in the ``Search.candidates`` format."""
        screened_pairs = self.likely.where(pair_filter).select(*PAIR)
        return screened_pairs.union(
            self.sifted(self.pairs(pair_filter & may_reach(min_cosine)))
        ).distinct()

    def sifted(self, pairs: DataFrame) -> DataFrame:
        """Prune ``pairs`` with ``sift``, if set, before their weights are fetched."""
        return pairs if self.sift is None else self.sift(materialize_as_table(pairs))


def screen_candidates(
    postings: DataFrame,
    plan_comparisons: Callable[[pa.RecordBatch], ComparisonPlan],
    n_vectors: int,
    tile_side: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the candidate pairs and the deferred ``bucket`` keys (``None`` if there are none).

    If the postings have an ``is_new`` column, only pairs with a new posting are compared.
    """
    sizes = postings.groupBy("bucket").agg(count("*").alias("size"))
    shared_buckets = materialize_as_table(sizes.where("size > 1"))
    large_buckets = shared_buckets.where(
        col("size") > _TILES_PER_BUCKET * tile_side
    ).select("bucket")
    # Singleton buckets cannot produce pairs.
    postings = prefilter_by_bitmap(postings, shared_buckets.select("bucket"))
    if not large_buckets.isEmpty():
        postings = join_dimension(
            postings, broadcast_if_small(large_buckets), "bucket", "anti"
        )
    pair_fields = [
        field
        for side in ("_a", "_b")
        for field in with_suffix(postings[[*POSTING_COLUMNS]], side).dtypes
    ]
    schema = ", ".join(["bucket long", *map(" ".join, pair_fields)])
    process_batch = partial(_screen_batch, plan_comparisons)
    n_tasks = n_vectors // _VECTORS_PER_TASK
    results = materialize_as_table(
        map_groups(postings, "bucket", process_batch, schema, n_tasks)
    )

    deferred_buckets = broadcast_if_small(
        results.select("bucket").dropna().union(large_buckets)
    )
    candidate_pairs = results.where("bucket IS NULL").drop("bucket")
    return candidate_pairs, None if deferred_buckets.isEmpty() else deferred_buckets


def _screen_batch(
    plan_comparisons: Callable[[pa.RecordBatch], ComparisonPlan],
    postings: pa.RecordBatch,
) -> Columns:
    """Return one row per candidate pair, followed by one row per deferred bucket."""
    rows, n_comparisons, is_candidate, deferred_rows, n_skipped = plan_comparisons(
        postings
    )
    buckets = postings["bucket"].to_numpy()
    deferred_buckets = np.unique(buckets[deferred_rows])
    n_comparisons = np.where(np.isin(buckets, deferred_buckets)[rows], 0, n_comparisons)
    right_rows = rows
    starts = np.arange(len(rows)) + 1 + n_skipped
    if "is_new" in postings.column_names:
        # Existing rows are compared against a second list that contains only the new rows.
        is_new = np.asarray(postings["is_new"])[rows]
        right_rows = np.concatenate([rows, rows[is_new]])
        new_offsets = len(rows) + ragged.lengths_to_offsets(is_new)
        n_comparisons = np.where(
            is_new,
            n_comparisons,
            new_offsets[starts + n_comparisons] - new_offsets[starts],
        )
        starts = np.where(is_new, starts, new_offsets[starts])

    encoded_pairs = [np.zeros(0, np.int64)]
    for chunk in slice_by_cost(n_comparisons, _PAIR_BATCH_SIZE):
        a = np.repeat(rows[chunk], n_comparisons[chunk])
        b = right_rows[ragged.concat_ranges(starts[chunk], n_comparisons[chunk])]
        mask = is_candidate(a, b) & (a != b)
        encoded_pairs.append(
            np.minimum(a, b)[mask] * len(postings) + np.maximum(a, b)[mask]
        )
    a, b = np.divmod(np.unique(np.concatenate(encoded_pairs)), len(postings))
    in_order = np.asarray(
        pc.less(postings["vector_id"].take(a), postings["vector_id"].take(b))
    )
    pair_rows = np.where(in_order, a, b), np.where(in_order, b, a)

    null_pairs, null_buckets = (
        pa.nulls(len(values), pa.int64()) for values in (deferred_buckets, pair_rows[0])
    )
    columns = {"bucket": pa.concat_arrays([null_buckets, pa.array(deferred_buckets)])}
    for side, side_rows in zip(("_a", "_b"), pair_rows):
        indices = pa.concat_arrays([pa.array(side_rows), null_pairs])
        columns |= {
            name + side: postings[name].take(indices) for name in POSTING_COLUMNS
        }
    return columns
