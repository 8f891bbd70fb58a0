"""Process a table of vector pairs without duplicating the vectors for every pair.

The number of pairs grows quadratically with the number of near-duplicates. Pairs are partitioned
into tiles as ids only, and each vector is shuffled once to every tile that references it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    greatest,
    least,
    lit,
    map_keys,
    map_values,
    pmod,
    shiftright,
    size,
    xxhash64,
)

from phrasemill.functions.expressions import ColumnOrName
from phrasemill.llm import ragged
from phrasemill.llm.tasks import Columns
from phrasemill.operators.blocks import map_cogrouped_blocks, slice_by_cost
from phrasemill.operators.joins import join_dimension, prefilter_by_bitmap, with_suffix
from phrasemill.session import task_count
from phrasemill.similarity.buckets import PAIR
from phrasemill.workspace import materialize_as_table

_TILE_PAIRS = 1_000_000
_MIN_TILE_PAIRS = 100_000
_BLOCK_ENTRIES = 1_000_000
_ENTRIES_AT_ONCE = 1 << 16


def map_pair_tiles(
    pairs: DataFrame,
    vectors: DataFrame,
    entries: Column,
    carried: list[ColumnOrName],
    process_tile: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
    entries_per_block: int,
) -> DataFrame:
    """Apply ``process_tile`` to each tile of materialized ``pairs`` and the vectors it references.

    Each vector row has ``vector_id``, the ``entries`` array and the ``carried`` columns. A tile
    joins two blocks of vectors, each with up to roughly ``entries_per_block`` entries.
    """
    spark = pairs.sparkSession
    exploded_id = explode(array(*PAIR)).alias("vector_id")
    referenced_vectors = prefilter_by_bitmap(vectors, pairs.select(exploded_id))
    referenced_vectors = materialize_as_table(
        referenced_vectors.select("vector_id", entries.alias("entries"), *carried)
    )
    n_entries = referenced_vectors.agg(F.sum(size("entries"))).first()[0] or 1
    n_pairs = pairs.count()
    tiles_for_parallelism = min(
        n_pairs / _MIN_TILE_PAIRS, 2 * spark.sparkContext.defaultParallelism
    )
    n_tiles = max(n_pairs / _TILE_PAIRS, tiles_for_parallelism)
    n_blocks = math.ceil(max(n_entries / entries_per_block, math.sqrt(2 * n_tiles)))

    blocks = [pmod(xxhash64(name), lit(n_blocks)) for name in PAIR]
    row = greatest(*blocks)
    column = least(*blocks)
    tiled_pairs = pairs.withColumn("block", shiftright(row * (row + 1), 1) + column)
    tiled_vectors = join_dimension(
        tiled_pairs.select("block", exploded_id).distinct(),
        referenced_vectors,
        "vector_id",
    )
    n_tasks = max(task_count(spark), math.ceil(n_tiles), n_blocks)
    return map_cogrouped_blocks(
        *(side.repartition(n_tasks, "block") for side in (tiled_pairs, tiled_vectors)),
        process_tile,
        schema,
    )


def compute_dot_products(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each materialized pair's ``score`` and both vectors' columns except ``weights``."""
    metadata = vectors.drop("weights")
    schema = ", ".join(
        with_suffix(metadata, side).schema.toDDL() for side in ("_a", "_b")
    )
    carried = [*metadata.drop("vector_id").columns, map_keys("weights").alias("terms")]
    weights = map_values("weights")
    process_tile = partial(_score_tile, metadata.columns)
    schema += ", score double"
    return map_pair_tiles(
        pairs, vectors, weights, carried, process_tile, schema, _BLOCK_ENTRIES
    )


def _score_tile(
    output_cols: list[str], pairs: pa.RecordBatch, vectors: pa.RecordBatch
) -> Columns:
    a, b = _find_pair_row_indices(pairs, vectors["vector_id"])
    terms = vectors["terms"].flatten().dictionary_encode()
    (sizes, weights), term_ids = (
        ragged.from_lists(vectors["entries"]),
        terms.indices.to_numpy(),
    )
    offsets = ragged.lengths_to_offsets(sizes)
    vocab_size = len(terms.dictionary)
    entry_keys = ragged.owners(sizes) * vocab_size + term_ids
    order = np.argsort(entry_keys)
    entry_keys = entry_keys[order]
    sorted_weights = weights[order]
    scores = np.empty(len(a))
    for chunk in slice_by_cost(sizes[a], _ENTRIES_AT_ONCE):
        n_terms, right_rows = sizes[a[chunk]], b[chunk]
        entry_indices = ragged.concat_ranges(offsets[a[chunk]], n_terms)
        pair_indices = ragged.owners(n_terms)
        lookup_keys = right_rows[pair_indices] * vocab_size + term_ids[entry_indices]
        first = offsets[right_rows[0]]
        last = offsets[right_rows[-1] + 1] - 1
        positions = first + np.searchsorted(entry_keys[first:last], lookup_keys)
        products = np.where(
            entry_keys[positions] == lookup_keys,
            weights[entry_indices] * sorted_weights[positions],
            0,
        )
        scores[chunk] = np.bincount(pair_indices, products, len(right_rows))
    sides = (("_a", a), ("_b", b))
    pair_columns = {
        name + side: vectors[name].take(rows)
        for side, rows in sides
        for name in output_cols
    }
    return pair_columns | {"score": scores}


def _find_pair_row_indices(pairs: pa.RecordBatch, ids: pa.Array) -> np.ndarray:
    """Return both sides' row indices, sorted by the second. Duplicate ids fan out as in a join."""
    first_rows = pc.index_in(ids, ids).to_numpy()
    counts = np.bincount(first_rows, minlength=len(ids) + 1)
    rows = np.argsort(first_rows)
    pair_rows = np.array(
        [pc.index_in(pairs[name], ids).fill_null(len(ids)).to_numpy() for name in PAIR]
    )
    for side in range(2):
        n_rows = counts[pair_rows[side]]
        matched_rows = rows[
            ragged.concat_ranges(
                ragged.lengths_to_offsets(counts)[pair_rows[side]], n_rows
            )
        ]
        pair_rows = np.repeat(pair_rows, n_rows, axis=1)
        pair_rows[side] = matched_rows
    return pair_rows[:, np.argsort(pair_rows[1])].astype(np.int64)
