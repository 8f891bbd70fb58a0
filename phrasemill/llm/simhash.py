"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their 8 bytes. The index
holds a posting list for each (position, byte). Matching bytes are counted per pair, and the exact
distance is computed only for pairs that reach that count.

A single index would put 1/256 of the corpus in each posting list, so it is sharded by combinations
of byte positions. Every near-duplicate pair matches exactly on at least one combination.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from phrasemill.llm import ragged
from phrasemill.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_spanning_edges,
)
from phrasemill.llm.tasks import Columns, select_id_and_text, map_batches, map_groups
from phrasemill.llm.tiles import BOTH_SIDES, replicate_to_tiles
from phrasemill.llm.words import split_words
from phrasemill.operators.joins import join_dimension
from phrasemill.workspace import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_FINGERPRINT_BYTES = 8
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in over half
    of the shingles' XXH64 hashes, counting duplicates. A text shorter than ``shingle_words`` is
    treated as a single shingle. Null texts and texts without words get a fingerprint of zero.
    """
    fingerprint_func = partial(_fingerprint_batch, shingle_words)
    return map_batches(
        select_id_and_text(documents), fingerprint_func, "doc_id long, fingerprint long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    Identical fingerprints are indexed once, and shards with more than ``block_rows`` distinct
    fingerprints are split across tasks.

    Null and empty texts form one group. Duplicate rows each get a result. Rows with a null id are
    not linked and get a null ``component_id``. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(
            f"max_distance must lie between 0 and {_FINGERPRINT_BYTES - 2}."
        )
    fingerprints = materialize_as_table(compute_fingerprints(documents, shingle_words))
    by_fingerprint = fingerprints.where("doc_id IS NOT NULL").groupBy(
        col("fingerprint").alias("node")
    )
    nodes = by_fingerprint.agg(F.min("doc_id").alias("least"))

    masks = array(
        *(lit(mask).cast("long") for mask in _build_shard_masks(max_distance))
    )
    shard_key = xxhash64("mask", col("node").bitwiseAND(col("mask")))
    sharded = nodes.withColumn("mask", explode(masks)).withColumn("bucket", shard_key)
    tiles = replicate_to_tiles(sharded, block_rows).drop("bucket")
    components = find_connected_components(
        map_groups(
            tiles,
            "tile",
            partial(_build_near_duplicate_edges, max_distance),
            EDGE_SCHEMA,
        )
    )

    grouped_nodes = nodes.unionByName(components.drop("root")).groupBy(
        col("node").alias("fingerprint")
    )
    joined = join_dimension(
        fingerprints,
        grouped_nodes.agg(F.min("least").alias("least")),
        "fingerprint",
        "left",
    )
    component_id = when(isnotnull("doc_id"), col("least"))
    return joined.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    deduplicated by exact text only.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    representative_ids = (
        groups.where("doc_id <=> component_id")
        .select(col("doc_id").alias("id"))
        .distinct()
    )
    keyed_documents = documents.select(
        struct("*").alias("row"),
        coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("key"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(asc_nulls_last("row.text"))
    )
    deduped = keyed_documents.withColumn("place", row_number).where("place = 1")
    joined = deduped.join(representative_ids, col("key") == col("id"), "left")
    return joined.where("id IS NOT NULL OR row.doc_id IS NULL").select("row.*")


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    offsets, words = split_words(pc.ascii_lower(batch["text"]))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_lengths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    shingle_tokens = words.take(
        ragged.concat_ranges(
            ragged.concat_ranges(offsets[:-1], shingle_counts), shingle_lengths
        )
    )
    shingles = pc.binary_join(
        ragged.to_lists(ragged.lengths_to_offsets(shingle_lengths), shingle_tokens), " "
    )
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), "<u8")

    bin_offsets = ragged.owners(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for column in _to_byte_matrix(hashes).T
    ]
    packed_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"doc_id": batch["doc_id"], "fingerprint": packed_bits.view("<i8").ravel()}


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _build_shard_masks(max_distance: int) -> list[int]:
    """Split the bytes into ``max_distance + 2`` segments and return a bitmask for each pair.

    Fingerprints within ``max_distance`` bits of each other match on at least two segments.
    """
    segments = np.array_split(np.arange(_FINGERPRINT_BYTES), max_distance + 2)
    byte_masks = (
        np.isin(np.arange(_FINGERPRINT_BYTES), np.concatenate(pair))
        for pair in combinations(segments, 2)
    )
    return [
        (255 * byte_mask).astype(np.uint8).view("<i8").item()
        for byte_mask in byte_masks
    ]


def _build_near_duplicate_edges(max_distance: int, tiles: pa.RecordBatch) -> Columns:
    fingerprints = tiles["node"].to_numpy()
    sides = tiles["side"].to_numpy()
    tile_indices = ragged.owners(np.diff(ragged.run_offsets(tiles["tile"].to_numpy())))
    is_shard_byte = _to_byte_matrix(tiles["mask"].to_numpy()) > 0

    # All pairs in a tile match on the shard's bytes, so only other positions need posting lists.
    pair_keys = []
    for position in range(_FINGERPRINT_BYTES):
        rows = np.flatnonzero(~is_shard_byte[:, position])
        a, b = _pairs_within_groups(
            rows,
            tile_indices[rows] * 256 + _to_byte_matrix(fingerprints)[rows, position],
        )
        pair_keys.append((a * len(fingerprints) + b)[sides[a] | sides[b] == BOTH_SIDES])
    pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    a, b = np.divmod(pairs, len(fingerprints))

    is_candidate = (
        match_counts + is_shard_byte.sum(axis=1)[a] >= _FINGERPRINT_BYTES - max_distance
    )
    a, b = a[is_candidate], b[is_candidate]
    is_match = (
        np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
        <= max_distance
    )
    return build_spanning_edges(
        fingerprints, tiles["least"].to_numpy(), a[is_match], b[is_match]
    )


def _pairs_within_groups(
    rows: np.ndarray, group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(group_keys, kind="stable")
    offsets = ragged.run_offsets(group_keys[order])
    next_indices = np.arange(1, len(rows) + 1)
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - next_indices
    return (
        np.repeat(rows[order], pair_counts),
        rows[order][ragged.concat_ranges(next_indices, pair_counts)],
    )
