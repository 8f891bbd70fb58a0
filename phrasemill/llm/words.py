"""Batch tokenization into words, either as Arrow strings or as spans with hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phrasemill.llm.ragged import lengths_to_offsets

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace, returning per-text offsets and a flat array of words."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    if is_word.all():
        return offsets, words
    return lengths_to_offsets(is_word)[offsets], words.filter(is_word)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


class SliceHashes:
    """64-bit polynomial rolling hash over unsigned integers, hashing any slice in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = _powers(_GOLDEN_GAMMA, len(values) + 1)
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)
        self._inverse_powers = _powers(pow(_GOLDEN_GAMMA, -1, 1 << 64), len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``values[start:end]``, independent of the slice's position."""
        polynomials = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix(polynomials + (ends - starts).astype(np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


def blank_white_space(code_points: np.ndarray) -> np.ndarray:
    """Map ASCII whitespace to zero, and every other code point to a distinct positive value."""
    return (code_points + 1) * (
        (code_points != 32) & ((code_points < 9) | (code_points > 13))
    )


class WordSpans:
    """Word boundaries for a batch of texts, as code point offsets into the newline-joined texts.

    ``normalize`` maps word separators to zero, and other code points to the value to hash.
    Text ``i`` begins at ``text_starts[i]`` and contains the words ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(
        self,
        texts: list[str],
        normalize: Callable[[np.ndarray], np.ndarray] = blank_white_space,
    ):
        self.code_points = np.frombuffer(
            "\n".join(texts).encode("utf-32-le"), np.uint32
        )
        self.folded = normalize(self.code_points)
        boundaries = np.flatnonzero(
            np.diff(self.folded > 0, prepend=False, append=False)
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return SliceHashes(self.folded).of(self.starts, self.ends)
