"""MinHash LSH: choose the band count for a target recall and compute band keys in bulk."""

from __future__ import annotations

import math

import numpy as np

from phrasemill.llm.words import mix


def required_bands(jaccard: float, rows_per_band: int, recall: float) -> int:
    """Return the minimum number of bands that achieves ``recall`` at this Jaccard similarity."""
    if not (0 < jaccard <= 1 and 0 < recall < 1):
        raise ValueError("The similarity must lie in (0, 1] and the recall in (0, 1).")
    if jaccard == 1:
        return 1
    return math.ceil(math.log1p(-recall) / math.log1p(-(jaccard**rows_per_band)))


def compute_band_keys(
    hashes: np.ndarray, offsets: np.ndarray, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return a row of ``n_bands`` keys for each non-empty list of well-mixed 64-bit ``hashes``."""
    elements = hashes.astype(np.uint32)
    seeds = mix(np.arange(1, 1 + n_bands * rows_per_band, dtype=np.uint64)).reshape(
        n_bands, rows_per_band
    )
    keys = np.repeat(seeds[:, :1], len(offsets) - 1, axis=1)
    for band, multipliers in enumerate(seeds.astype(np.uint32) | 1):
        for multiplier in multipliers:
            keys[band] = mix(
                keys[band] + np.minimum.reduceat(elements * multiplier, offsets[:-1])
            )
    return keys.T.view(np.int64)
