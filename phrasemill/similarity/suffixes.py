"""In-task bucket splitting and comparison planning for the exact search.

Each posting holds its vector's *suffix*: the entries from the bucket's term onwards, each packed as
a 16-bit term hash and a 16-bit weight, rounded up. Hash collisions and rounding can only
overestimate similarity, so a similar pair is never dropped in the bucket of its rarest shared term.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    least,
    lit,
    map_keys,
    map_values,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
    zip_with,
)

from phrasemill.llm import ragged
from phrasemill.similarity.outlines import BOUND_SLACK, SIGNATURE_CELLS, SignatureBatch
from phrasemill.similarity.screening import ComparisonPlan

# Total suffix size is quadratic in the term count, so longer vectors use their signature instead.
MAX_TERMS = 96

N_CODES = 1 << 16
_WEIGHT_SCALE = 0xFFFF
# Sentinel code appended to each suffix, meaning that no more terms are shared.
_END_CODE = N_CODES
_GRADES = 1023

# Approximate cost of indexing a posting under one extra key, measured in pair comparisons.
_KEY_COST = 0.5
_FEW_PARTNERS = 3


def pack_entries(weights_col: str) -> Column:
    """Pack each entry of a unit vector's weight map into a single integer."""

    def pack_entry(term: Column, weight: Column) -> Column:
        quantized = ceil(least(F.abs(weight), lit(1.0)) * _WEIGHT_SCALE).cast("int")
        # The code is a remainder of the unsigned hash that preserves the term's signature cell.
        term_hash = xxhash64(term)
        code = (
            shiftrightunsigned(term_hash, 1)
            % (_END_CODE // SIGNATURE_CELLS * SIGNATURE_CELLS // 2)
            * 2
        )
        return shiftleft((code + term_hash.bitwiseAND(1)).cast("int"), 16).bitwiseOR(
            quantized
        )

    return zip_with(map_keys(weights_col), map_values(weights_col), pack_entry)


def unpack_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``pack_entries`` output into term codes (all below ``N_CODES``) and weights."""
    return (
        entries.view(np.uint32).astype(np.intp) >> 16,
        (entries & _WEIGHT_SCALE) / _WEIGHT_SCALE,
    )


def meetings(
    min_cosine: float,
    max_key_terms: int,
    tile_side: int,
    most_long: float,
    postings: pa.RecordBatch,
) -> ComparisonPlan:
    """Plan comparisons, splitting buckets on additional shared terms while that lowers the cost.

    Long vectors are not compared with each other in buckets with more than ``most_long`` of them.
    """
    suffixes = _Suffixes(postings, min_cosine)
    bucket_sizes = np.diff(ragged.run_offsets(postings["bucket"].to_numpy()))
    buckets = ragged.owners(bucket_sizes)
    keys = suffixes.keys(buckets, suffixes.starts, np.zeros(len(buckets)), buckets)
    final_keys = []
    for _ in range(1, max_key_terms):
        pair_counts = np.bincount(
            keys.part, keys.partners * (suffixes.codes[keys.at] != _END_CODE)
        )
        is_expensive = pair_counts > _FEW_PARTNERS * np.bincount(keys.part)
        if not is_expensive.any():
            break
        extended_keys = suffixes.lengthened(keys.where(is_expensive[keys.part]))
        split_cost = np.bincount(
            extended_keys.parent, extended_keys.partners + _KEY_COST, len(pair_counts)
        )
        should_split = is_expensive & (split_cost < pair_counts)
        final_keys.append(keys.where(~should_split[keys.part]))
        keys = extended_keys.where(should_split[extended_keys.parent])
    keys = _ExtendedKeys(*map(np.concatenate, zip(*final_keys, keys)))
    rows = suffixes.owners[keys.at]

    # Long vectors have no extended keys. Compare each with the other long vectors in its bucket,
    # then with the suffixes in descending length, down to its minimum required term overlap.
    n_long = np.bincount(buckets, suffixes.is_long).astype(np.int64)
    mixed_rows = np.flatnonzero(n_long[buckets])
    mixed_buckets = buckets[mixed_rows]
    n_terms = np.where(suffixes.is_long, MAX_TERMS + 1, suffixes.sizes - 1)
    sorted_rows = mixed_rows[np.lexsort([-n_terms[mixed_rows], mixed_buckets])]
    is_long = suffixes.is_long[sorted_rows]
    rank = mixed_rows - ragged.lengths_to_offsets(bucket_sizes)[mixed_buckets]
    min_overlap = np.minimum(postings["fewest"].fill_null(0).to_numpy(), MAX_TERMS + 1)
    sort_keys, lookup_keys = (
        mixed_buckets * (MAX_TERMS + 2) - n[sorted_rows] for n in (n_terms, min_overlap)
    )
    n_following = (
        np.searchsorted(sort_keys, lookup_keys, "right")
        - np.arange(len(mixed_rows))
        - 1
    )
    n_skipped = np.where(
        is_long & (n_long[mixed_buckets] > most_long),
        n_long[mixed_buckets] - rank - 1,
        0,
    )
    n_comparisons = np.where(is_long, n_following - n_skipped, 0)
    deferred_rows = mixed_rows[
        np.bincount(mixed_buckets, n_comparisons)[mixed_buckets] > tile_side**2 / 2
    ]
    return ComparisonPlan(
        np.concatenate([rows, sorted_rows]),
        np.concatenate([keys.partners, n_comparisons]),
        suffixes.may_reach,
        np.concatenate([rows[keys.partners >= tile_side], deferred_rows]),
        np.concatenate([np.zeros_like(rows), n_skipped]),
    )


class _ExtendedKeys(NamedTuple):
    """Postings grouped by extended key into sub-buckets (``part``) of a ``parent`` bucket.

    ``at`` is the index of the key's last entry, and ``mass`` is the sum of its squared weights.
    """

    parent: np.ndarray
    part: np.ndarray
    at: np.ndarray
    mass: np.ndarray
    partners: np.ndarray

    def where(self, mask: np.ndarray) -> _ExtendedKeys:
        return _ExtendedKeys(*(column[mask] for column in self))


class _Suffixes:
    def __init__(self, postings: pa.RecordBatch, min_cosine: float):
        sizes, packed = ragged.from_lists(postings["suffix"])
        packed = np.insert(
            packed.view(np.uint32).astype(np.int64), np.cumsum(sizes), _END_CODE << 16
        )
        self.min_cosine = max(min_cosine - BOUND_SLACK, 0)
        self.sizes = sizes + 1
        self.codes = packed >> 16
        self.weights = (packed & _WEIGHT_SCALE) / _WEIGHT_SCALE
        self.owners, offsets = ragged.owners(self.sizes), ragged.lengths_to_offsets(
            self.sizes
        )
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.mass_before = np.concatenate([[0], np.cumsum(self.weights**2)])

        self.is_long = sizes == 0
        self.outline_rows = np.cumsum(self.is_long) - 1
        signatures = pa.RecordBatch.from_struct_array(postings["outline"].drop_null())
        self.outlines = SignatureBatch(signatures, min_cosine)

        self.cells = self.codes % SIGNATURE_CELLS
        max_weights = np.zeros((len(sizes), SIGNATURE_CELLS), np.uint8)
        max_weights[self.is_long] = np.ceil(
            np.minimum(self.outlines.lengths(), 1) * 255
        )
        self.heaviest, quantized = max_weights.ravel(), np.ceil(
            self.weights * 255
        ).astype(np.uint8)
        np.maximum.at(
            self.heaviest, self.owners * SIGNATURE_CELLS + self.cells, quantized
        )

    def keys(
        self,
        parent: np.ndarray,
        entry_indices: np.ndarray,
        prefix_mass: np.ndarray,
        key: np.ndarray,
    ) -> _ExtendedKeys:
        """Sort each sub-bucket by maximum shared mass and count the comparisons per posting.

        A posting's maximum shared mass is the sum of the squared weights it can still share. The
        product of two such masses is an upper bound on the pair's squared cosine.
        """
        max_shared_mass = (
            prefix_mass
            + self.mass_before[self.ends[self.owners[entry_indices]]]
            - self.mass_before[entry_indices]
        )
        mass_levels = np.clip(np.ceil(max_shared_mass * _GRADES), 1, _GRADES).astype(
            np.int64
        )
        sort_keys = key * (2 * _GRADES) - mass_levels
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        mass_levels = mass_levels[order]
        entry_indices = entry_indices[order]
        min_levels = np.ceil((self.min_cosine * _GRADES) ** 2 / mass_levels).astype(
            np.int64
        )
        last = (
            np.searchsorted(sort_keys, sort_keys + mass_levels - min_levels, "right")
            - 1
        )
        sub_buckets = ragged.owners(np.diff(ragged.run_offsets(key[order])))
        key_mass = prefix_mass[order] + self.weights[entry_indices] ** 2
        return _ExtendedKeys(
            parent[order],
            sub_buckets,
            entry_indices,
            key_mass,
            np.maximum(last - np.arange(len(entry_indices)), 0),
        )

    def lengthened(self, keys: _ExtendedKeys) -> _ExtendedKeys:
        """Extend each key with every term that a similar vector could share next."""
        ends = self.ends[self.owners[keys.at]]
        mass_cutoff = keys.mass + self.mass_before[ends] - self.min_cosine**2
        stops = np.minimum(
            np.searchsorted(self.mass_before, mass_cutoff, "right"), ends
        )
        n_extensions = np.maximum(stops - keys.at - 1, 0)
        entry_indices = ragged.concat_ranges(keys.at + 1, n_extensions)
        parent = np.repeat(keys.part, n_extensions)
        key = parent * (_END_CODE + 1) + self.codes[entry_indices]
        return self.keys(parent, entry_indices, np.repeat(keys.mass, n_extensions), key)

    def may_reach(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs whose cosine upper bound reaches the threshold.

        The bound multiplies each weight of one vector by the other's maximum weight in that cell.
        """
        a, b = np.where(self.is_long[a], b, a), np.where(self.is_long[a], a, b)
        sizes, both_long = self.sizes[a], self.is_long[a]
        entry_indices = ragged.concat_ranges(self.starts[a], sizes)
        products = (
            self.weights[entry_indices]
            * self.heaviest[
                np.repeat(b * SIGNATURE_CELLS, sizes) + self.cells[entry_indices]
            ]
        )
        is_candidate = (
            np.add.reduceat(products, ragged.lengths_to_offsets(sizes)[:-1])
            >= 255 * self.min_cosine
        )
        if both_long.any():
            signature_rows = (
                self.outline_rows[side_rows[both_long]] for side_rows in (a, b)
            )
            is_candidate[both_long] = self.outlines.may_reach(*signature_rows)
        return is_candidate
