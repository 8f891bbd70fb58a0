"""Near-duplicate embedding detection with int8 candidate generation and float64 verification.

Write a unit vector as ``u = q + e``, where ``q`` is its 8-bit code times a scale. Then
``u·v <= q_u·q_v + |e_u| + |e_v| + |e_u||e_v|`` by the Cauchy-Schwarz inequality, so a pair whose
upper bound is below the threshold can be pruned without false negatives.

Only the quantised vectors are replicated across a label's tiles (pairs of blocks). Full vectors are
sent only to tiles where they have a candidate match, and each tile emits link counts and a spanning
forest rather than pairs. Compute cost is quadratic in the number of distinct vectors per label, so
labels should be clusters whose number grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from phrasemill.llm.components import find_connected_components, merge_roots
from phrasemill.llm.ragged import from_lists
from phrasemill.llm.vectors import (
    compute_block_counts,
    explode_range,
    is_finite,
    to_matrix,
    with_block,
)
from phrasemill.operators.joins import join_dimension
from phrasemill.session import distribute_package, task_count
from phrasemill.workspace import materialize_as_table

MIN_COSINE = 0.93

_GROUP_KEYS = ("label", "dimension")
_TILE_KEYS = (*_GROUP_KEYS, "first", "second")
_STRIP_ROWS = 256

# Generous margin for float32 rounding error in the upper bound calculation.
_ROUNDING_TOLERANCE = 1e-5

# At or above this candidate density, a full matrix product is faster than gathering the pairs.
_DENSE_MASK_THRESHOLD = 0.1


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated by ``codes * scales``, with residual norms in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise non-zero row vectors and quantise them to int8 with a per-row scale."""
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None])
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return QuantisedVectors(codes.astype(np.int8), scales, errors.astype(np.float32))


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``left`` row indices with a mask of pairs that may reach ``min_cosine``.

    If both sides are the same block, each pair appears once and self-pairs are excluded.
    """
    # Use the fastest matmul dtype that represents the codes' dot products exactly.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    right_codes_t = right.codes.T.astype(exact_dtype)
    for start in range(0, len(left.codes), _STRIP_ROWS):
        rows = np.arange(start, min(start + _STRIP_ROWS, len(left.codes)))
        upper_bounds = left.codes[rows].astype(exact_dtype) @ right_codes_t
        upper_bounds *= left.scales[rows, None] * right.scales
        upper_bounds += (1 + left.errors[rows, None]) * (1 + right.errors) - 1
        candidate_mask = upper_bounds >= min_cosine - _ROUNDING_TOLERANCE
        yield rows, (
            np.triu(candidate_mask, start + 1) if left is right else candidate_mask
        )


def compute_exact_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the inner products of the row pairs selected by ``mask``, in row-major order."""
    if np.count_nonzero(mask) >= _DENSE_MASK_THRESHOLD * mask.size:
        return (left @ right.T)[mask]
    return np.concatenate(
        [right[row_mask] @ vector for vector, row_mask in zip(left, mask)]
    )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = 8192
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has
    that id). There are no false negatives.

    A row has no links if its id or label is null, or if its vector is null, zero or non-finite.
    Rows with a null id get a null ``component_id`` and are kept. Vectors of different dimensions
    are not compared. Duplicate rows link to each other and all appear in the output. Other columns
    are ignored, and empty input produces empty output.
    """
    distribute_package(embeddings_df.sparkSession)
    vector = col("embedding")
    row_id = col("vec_id").cast("long")
    is_comparable = (
        isnotnull("label") & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    digest = struct(
        *(xxhash64(lit(salt), "label", vector).alias(salt) for salt in "ab")
    )
    content_hash = when(isnotnull(row_id) & is_comparable, digest)
    hashed_df = embeddings_df.select(
        row_id.alias("vec_id"), "label", vector, content_hash.alias("content")
    )

    duplicate_groups = hashed_df.where("content IS NOT NULL").groupBy(
        "content", "label", "embedding"
    )
    distinct_df = duplicate_groups.agg(
        F.min("vec_id").alias("least"), count("*").alias("copies")
    )
    group_key_columns = {
        "label": col("label").cast("string"),
        "dimension": size(vector),
    }
    nodes_df = materialize_as_table(
        distinct_df.withColumns(group_key_columns).withColumn(
            "id", monotonically_increasing_id()
        )
    )

    candidates_df = _find_candidate_vectors(nodes_df, min_cosine, block_rows)
    full_vectors_df = join_dimension(
        candidates_df, nodes_df.select("id", "embedding", "least", "copies"), "id"
    )
    verified_df = materialize_as_table(
        _group_by_tile(full_vectors_df).applyInArrow(
            lambda tile: _verify_tile_candidates(tile, min_cosine),
            "id long, root long, least long, n_links long",
        )
    )
    components_df = find_connected_components(
        verified_df.selectExpr("id AS node_a", "root AS node_b", "least")
    )

    node_stats_df = nodes_df.selectExpr(
        "id", "content", "least", "copies - 1 AS n_links"
    )
    for partial_df in verified_df.drop("root"), components_df.selectExpr(
        "node AS id", "least"
    ):
        node_stats_df = node_stats_df.unionByName(partial_df, allowMissingColumns=True)
    totals_df = node_stats_df.groupBy("id").agg(
        F.max("content").alias("content"),
        F.min("least").alias("least"),
        F.sum("n_links").alias("n"),
    )
    component_id = coalesce("least", "vec_id")
    return join_dimension(
        hashed_df.select("vec_id", "content"), totals_df, "content", "left"
    ).select(
        "vec_id",
        coalesce("n", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_candidate_vectors(
    nodes_df: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return each vector's ``id`` and ``block`` for every tile where it has a candidate match."""
    block_counts = compute_block_counts(nodes_df, _GROUP_KEYS, block_rows, "blocks")
    assigned_df = with_block(
        nodes_df.select(*_GROUP_KEYS, "id", "embedding"),
        block_counts,
        _GROUP_KEYS,
        "blocks",
    )
    blocks_df = assigned_df.groupBy(*_GROUP_KEYS, "block").applyInArrow(
        lambda block: _serialize_block(block),
        "label string, dimension int, block long, blocks long, "
        "ids array<long>, codes binary, scales array<float>, errors array<float>",
    )
    tiles_df = blocks_df.withColumn("other", explode_range("blocks")).withColumns(
        {"first": least("block", "other"), "second": greatest("block", "other")}
    )
    return _group_by_tile(tiles_df).applyInArrow(
        lambda tile: _find_tile_candidates(tile, min_cosine),
        "label string, dimension int, first long, second long, block long, id long",
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    return df.repartition(task_count(df.sparkSession), *_TILE_KEYS).groupBy(*_TILE_KEYS)


def _serialize_block(block: pa.Table) -> pa.Table:
    codes, scales, errors = quantise(to_matrix(block["embedding"]))
    values = {"ids": block["id"].to_numpy(), "codes": codes.tobytes()}
    values |= {"scales": scales, "errors": errors}
    keys = {name: block[name][:1] for name in (*_GROUP_KEYS, "block", "blocks")}
    return pa.table(keys | {name: [value] for name, value in values.items()})


def _deserialize_block(block: pa.Table) -> QuantisedVectors:
    scales = from_lists(block["scales"])[1]
    errors = from_lists(block["errors"])[1]
    codes = np.frombuffer(block["codes"][0].as_py(), np.int8)
    return QuantisedVectors(codes.reshape(len(scales), -1), scales, errors)


def _find_tile_candidates(tile: pa.Table, min_cosine: float) -> pa.Table:
    blocks = [_deserialize_block(tile.slice(row, 1)) for row in range(tile.num_rows)]
    block_sizes, ids = from_lists(tile["ids"])
    is_candidate = np.zeros(len(ids), bool)
    for rows, candidate_mask in find_candidate_pairs(blocks[0], blocks[-1], min_cosine):
        is_candidate[rows] |= candidate_mask.any(axis=1)
        is_candidate[-block_sizes[-1] :] |= candidate_mask.any(axis=0)
    block_indices = (np.flatnonzero(is_candidate) >= block_sizes[0]).astype(np.int64)
    return (
        tile.select([*_TILE_KEYS, "block"])
        .take(block_indices)
        .append_column("id", [ids[is_candidate]])
    )


def _verify_tile_candidates(tile: pa.Table, min_cosine: float) -> pa.Table:
    vectors = _rescale_vectors(to_matrix(tile["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    copy_counts = tile["copies"].to_numpy()
    in_first_block = pc.equal(tile["block"], tile["first"]).to_numpy()
    rows_by_block = [
        np.flatnonzero(mask) for mask in (in_first_block, ~in_first_block) if mask.any()
    ]
    blocks = [quantise(vectors[indices]) for indices in rows_by_block]

    n_links = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    left = vectors[rows_by_block[0]]
    right = vectors[rows_by_block[-1]]
    for rows, candidate_mask in find_candidate_pairs(blocks[0], blocks[-1], min_cosine):
        mask_rows, mask_columns = np.nonzero(candidate_mask)
        a = rows_by_block[0][rows[mask_rows]]
        b = rows_by_block[-1][mask_columns]
        is_match = (
            compute_exact_inner_products(left[rows], right, candidate_mask)
            / (norms[a] * norms[b])
            >= min_cosine
        )
        a, b = a[is_match], b[is_match]
        np.add.at(n_links, a, copy_counts[b])
        np.add.at(n_links, b, copy_counts[a])
        roots = merge_roots(roots, a, b)
    output_columns = {
        "id": tile["id"],
        "root": tile["id"].take(roots),
        "least": tile["least"],
    }
    return pa.table(output_columns | {"n_links": n_links}).filter(n_links > 0)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, preserving cosines and keeping squares in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)
