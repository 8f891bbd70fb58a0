"""Compact, fixed-size signatures of unit vectors, used to prune most dissimilar pairs.

Terms are hashed into 192 cells, and the signature stores the vector's L2 norm within each cell,
rounded up. By the Cauchy-Schwarz inequality, the dot product of two signatures is an upper bound on
that of the vectors. Searches can therefore shuffle only signatures, filter on them with no false
negatives, and fetch the full weights for the few remaining pairs.

Each norm is quantized to a three-bit multiple of the vector's ``step`` and stored across bit
planes, which reduces the dot product to popcounts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    map_keys,
    map_values,
    struct,
    transform,
    xxhash64,
)

from phrasemill.functions.expressions import ColumnOrName
from phrasemill.session import distribute_package

# Tolerance so that rounding errors in a bound do not drop a pair exactly at the threshold.
BOUND_SLACK = 1e-6

_WORD_INDICES = range(3)
_BIT_PLANES = range(3)
SIGNATURE_CELLS = 64 * len(_WORD_INDICES)
_MAX_STEPS = 2 ** len(_BIT_PLANES) - 1
_PLANE_NAMES = [
    f"plane{plane}_{word}" for plane, word in product(_BIT_PLANES, _WORD_INDICES)
]

# DDL schema of the signature columns.
SIGNATURE_SCHEMA = ", ".join(
    ["step double", *(f"{name} bigint" for name in _PLANE_NAMES)]
)

# Maps (term hashes, weights, vector start offsets) to one row of keys per vector.
SketchFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def compute_signatures(
    vectors: DataFrame,
    *passthrough_cols: ColumnOrName,
    sketch: SketchFunction | None = None,
) -> DataFrame:
    """Return ``passthrough_cols`` with each vector's signature and optional sketch, in one pass."""
    distribute_package(vectors.sparkSession)
    hashes = transform(map_keys("weights"), lambda term: xxhash64(term))
    rows = vectors.select(
        *passthrough_cols,
        hashes.alias("_hashes"),
        map_values("weights").alias("_weights"),
    )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_hashes = batch["_hashes"].flatten().to_numpy().view(np.uint64)
            weights = batch["_weights"].flatten().to_numpy()
            row_indices = batch["_weights"].value_parent_indices().to_numpy()
            columns = dict(zip(batch.column_names[:-2], batch.columns))
            columns |= _build_signature_arrays(term_hashes, weights, row_indices)
            if sketch:
                keys = sketch(
                    term_hashes,
                    weights,
                    np.flatnonzero(np.diff(row_indices, prepend=-1)),
                )
                offsets = np.arange(0, keys.size + 1, keys.shape[1])
                columns["sketch"] = pa.ListArray.from_arrays(
                    offsets, keys.ravel().view(np.int64)
                )
            yield pa.record_batch(columns)

    fields = [rows.drop("_hashes", "_weights").schema.toDDL(), "step double NOT NULL"]
    fields += [f"{name} long NOT NULL" for name in _PLANE_NAMES]
    return rows.mapInArrow(
        add_signatures, ", ".join(fields + ["sketch array<long>"] * bool(sketch))
    )


def signature_struct() -> Column:
    """Combine the signature columns into a struct."""
    return struct("step", *_PLANE_NAMES)


def splitmix64(values: np.ndarray, salt: int) -> np.ndarray:
    """Hash uint64 values with SplitMix64, giving uncorrelated output for each ``salt``."""
    values = values + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def may_reach(min_cosine: float) -> Column:
    """Return whether the bound from the ``_a`` and ``_b`` signatures reaches ``min_cosine``."""
    # Use doubles: integer arithmetic would add an overflow check to every term on this hot path.
    quantized_dot = " + ".join(
        f"{2 ** (a + b)}D * bit_count(plane{a}_{word}_a & plane{b}_{word}_b)"
        for word, a, b in product(_WORD_INDICES, _BIT_PLANES, _BIT_PLANES)
    )
    return expr(f"({quantized_dot}) * step_a * step_b") >= min_cosine - BOUND_SLACK


class SignatureBatch:
    """Signatures of a record batch, for evaluating the ``may_reach`` filter inside a task."""

    def __init__(self, rows: pa.RecordBatch, min_cosine: float):
        planes = np.array([rows[name].to_numpy() for name in _PLANE_NAMES]).view(
            np.uint64
        )
        self._planes = planes.reshape(len(_BIT_PLANES), len(_WORD_INDICES), len(rows))
        self._filled = np.bitwise_or.reduce(self._planes)
        self._step = rows["step"].to_numpy()
        self._bar = min_cosine - BOUND_SLACK
        self._longest = (self._step * _MAX_STEPS).astype(np.float32)
        self._needed = (self._bar - BOUND_SLACK) / self._longest

    def lengths(self) -> np.ndarray:
        """Return the per-cell norms of each row, rounded up."""
        words = np.ascontiguousarray(self._planes.transpose(0, 2, 1))
        bits = np.unpackbits(words.view(np.uint8), axis=2)
        return sum(bits[plane] << plane for plane in _BIT_PLANES) * self._step[:, None]

    def share_enough(self, a: np.ndarray | slice, b: np.ndarray | slice) -> np.ndarray:
        """Prefilter pairs cheaply by assuming every shared cell has each row's maximum norm."""
        n_shared_cells = sum(
            np.bitwise_count(word[a] & word[b]) for word in self._filled
        )
        return n_shared_cells * self._longest[a] >= self._needed[b]

    def may_reach(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs ``(a[i], b[i])`` whose bound reaches the threshold."""
        is_candidate = self.share_enough(a, b)
        a, b = a[is_candidate], b[is_candidate]
        left = self._planes[:, :, a]
        right = self._planes[:, :, b]
        quantized_dot = sum(
            np.bitwise_count(left[i] & right[j]).sum(axis=0) << i + j
            for i, j in product(_BIT_PLANES, _BIT_PLANES)
        )
        is_candidate[is_candidate.copy()] = (
            quantized_dot * self._step[a] * self._step[b] >= self._bar
        )
        return is_candidate


def _build_signature_arrays(
    term_hashes: np.ndarray, weights: np.ndarray, row_indices: np.ndarray
) -> dict[str, np.ndarray]:
    cells, inverse = np.unique(
        row_indices * SIGNATURE_CELLS + (term_hashes % SIGNATURE_CELLS).astype(int),
        return_inverse=True,
    )
    norms = np.sqrt(np.bincount(inverse, weights * weights))
    rows = cells // SIGNATURE_CELLS
    step = (
        np.maximum.reduceat(norms, np.flatnonzero(np.diff(rows, prepend=-1)))
        / _MAX_STEPS
    )
    quantized = np.zeros((len(step), SIGNATURE_CELLS), np.uint8)
    quantized.ravel()[cells] = np.minimum(np.ceil(norms / step[rows]), _MAX_STEPS)
    planes = [
        np.packbits(quantized >> plane & 1, axis=1).view(np.int64)
        for plane in _BIT_PLANES
    ]
    return {"step": step, **dict(zip(_PLANE_NAMES, np.hstack(planes).T))}
