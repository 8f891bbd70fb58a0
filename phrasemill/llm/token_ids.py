"""Binary serialization of token ids and a size-bounded cache of word encodings."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Token id columns are stored as binary so that training jobs can memory-map them directly.
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def to_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Serialize each list as one binary value containing the raw bytes of its elements."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.dtype = ID_TYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``to_binary`` output into offsets and flat values. Nulls become empty lists."""
    column = column.cast(pa.binary()).fill_null(b"")
    _, offset_bytes, value_bytes = column.buffers()
    offsets = np.frombuffer(offset_bytes, np.int32, len(column) + 1, 4 * column.offset)
    values = np.frombuffer(value_bytes or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return (offsets - offsets[0]).astype(np.int64) // values.itemsize, values


def concatenate(offsets: np.ndarray, parts: pa.Array) -> pa.Array:
    """Concatenate each list of binary ``parts`` into one value."""
    part_offsets, all_bytes = from_binary(parts, np.dtype(np.uint8))
    return to_binary(part_offsets[offsets], all_bytes)


class WordEncodingCache:
    """A cache of ``encode`` results, keyed by word.

    Most words in a text recur. When the cache is full, entries with no hits are evicted first.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = _MAX_CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._recurred = np.zeros(0, bool)

    def ids(self, words: pa.Array) -> pa.Array:
        """Return the serialized token ids of each word, encoding only cache misses."""
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._words = self._words.filter(self._recurred)
            self._ids = self._ids.filter(self._recurred)
            self._recurred = np.zeros(len(self._words), bool)

        dict_encoded = words.cast(pa.string()).dictionary_encode()
        matches = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        self._recurred[hits] = True
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = dict_encoded.dictionary.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._recurred = np.concatenate(
                [self._recurred, np.zeros(len(misses), bool)]
            )
        return self._ids.take(cache_indices).take(dict_encoded.indices)
