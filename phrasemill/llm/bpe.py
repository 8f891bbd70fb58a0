"""Vectorised byte-level BPE using the merge ranks in a ``.tiktoken`` file.

Pre-tokenised pieces are bucketed by length into the rows of a padded matrix. At each step, every
row merges its leftmost lowest-ranked pair and shifts the following tokens left. Rows with no
mergeable pair are emitted and removed from the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from phrasemill.llm import ragged
from phrasemill.llm.tasks import Columns, select_id_and_text, map_batches
from phrasemill.llm.token_ids import (
    ID_TYPE,
    WordEncodingCache,
    concatenate,
    from_binary,
    to_binary,
)
from phrasemill.llm.words import mix

# Matches contractions, words, numbers, punctuation and whitespace. Merges never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cost per row is quadratic in its width, so longer pieces use an equivalent heap-based merge.
_MATRIX_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

_NO_RANK = np.iinfo(np.int32).max


class BytePairCodec:
    """A BPE codec whose token ids are merge ranks. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, packed as little-endian uint32 values."""
        matches = list(map(self._pattern.findall, texts.to_pylist()))
        pieces = pa.array(list(chain.from_iterable(matches)), pa.string())
        return concatenate(
            ragged.lengths_to_offsets(list(map(len, matches))), self._memory.ids(pieces)
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        offsets, ids = from_binary(token_ids)
        return concatenate(offsets, self._tokens.take(ids))

    @cached_property
    def _memory(self) -> WordEncodingCache:
        return WordEncodingCache(self._encode_pieces, max_bytes=8 << 20)

    @cached_property
    def _pairs(self) -> _PairRankTable:
        return _PairRankTable(self._ranks)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        pieces = pieces.cast(pa.binary())
        offsets, data = from_binary(pieces, np.dtype(np.uint8))
        lengths = np.diff(offsets)

        # A piece found in the vocabulary maps to that token, even if merges would not produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        results = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]
        buckets = np.where(vocab_ids < 0, np.searchsorted(_MATRIX_WIDTHS, lengths), -1)
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width), _NO_RANK, np.int32)
            piece_bytes = data[ragged.concat_ranges(offsets[rows], lengths[rows])]
            matrix[np.arange(width) < lengths[rows, None]] = self._byte_ids[piece_bytes]
            results += self._merge_rows(rows, matrix)
        for row in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            ids = self._merge_from_heap(pieces[row].as_py())
            results.append((np.full(len(ids), row), ids))

        piece_indices, ids = map(np.concatenate, zip(*results))
        ordered_ids = ids[np.argsort(piece_indices, kind="stable")].astype(ID_TYPE)
        return to_binary(
            ragged.lengths_to_offsets(
                np.bincount(piece_indices, minlength=len(pieces))
            ),
            ordered_ids,
        )

    def _merge_rows(
        self, piece_indices: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges, yielding aligned arrays of piece indices and token ids as rows finish."""
        # Pad both ends so every token has two neighbours. ranks[i] is for the pair at i and i + 1.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(piece_indices):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(piece_indices)), merge_pos]
            done = merged_ids == _NO_RANK
            final_ids = ids[done]
            is_token = final_ids != _NO_RANK
            yield np.repeat(piece_indices[done], is_token.sum(axis=1)), final_ids[
                is_token
            ]

            piece_indices, ids, ranks, merge_pos, merged_ids = (
                x[~done] for x in (piece_indices, ids, ranks, merge_pos, merged_ids)
            )
            rows = np.arange(len(piece_indices))
            prefix_mask = np.arange(ranks.shape[1]) <= merge_pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                ids[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._pairs.ranks(
                merged_ids, ids[rows, merge_pos + 1]
            )

    def _merge_from_heap(self, piece: bytes) -> np.ndarray:
        ends = {start: start + 1 for start in range(len(piece))}
        starts = {end: start for start, end in ends.items()}
        heap = []

        def push_candidate(boundary: int) -> None:
            if boundary in starts and boundary in ends:
                start, end = starts[boundary], ends[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if starts.get(boundary) == start and ends.get(boundary) == end:
                del starts[boundary], ends[boundary]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return np.array([self._ranks[piece[start:end]] for start, end in ends.items()])


class _PairRankTable:
    """A linear-probing hash table that maps a pair of token ids to the merged token's rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        entries = (
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        keys, values = np.fromiter(entries, (np.int64, 2)).T
        self._mask = (1 << (4 * len(keys)).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1)
        self._values = np.full(self._mask + 1, _NO_RANK, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._values[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys.view(np.uint64)).view(np.int64) & self._mask


def encode(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenise each row, returning ``doc_id`` and ``token_ids`` packed as little-endian uint32.

    Texts are never truncated and no shuffle is needed. Null or empty text produces no tokens.
    Duplicate rows and rows with a null id are encoded normally. Other columns are ignored, and
    empty input gives empty output.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "token_ids": broadcast_codec.value.encode(batch["text"]),
        }

    return map_batches(
        select_id_and_text(documents), encode_batch, "doc_id long, token_ids binary"
    )


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``decoded`` bytes.

    Null ``token_ids`` produce no bytes. An out-of-range token id raises an error, since it means
    the data was encoded with a different vocabulary.
    """
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        decoded = broadcast_codec.value.decode(batch["token_ids"])
        return {
            "doc_id": batch["doc_id"],
            "token_ids": batch["token_ids"],
            "decoded": decoded,
        }

    input_df = encoded.select(col("doc_id").cast("long").alias("doc_id"), "token_ids")
    return map_batches(
        input_df, decode_batch, "doc_id long, token_ids binary, decoded binary"
    )
