"""Encode full documents to token ids with the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from phrasemill.llm.ragged import lengths_to_offsets
from phrasemill.llm.token_ids import (
    ID_TYPE,
    WordEncodingCache,
    concatenate,
    from_binary,
    to_binary,
)
from phrasemill.llm.words import split_words

_WORDS_PER_CALL = 256


@dataclass
class DocumentTokenizer:
    """A tokenizer built from any ``tokenizers`` JSON definition and an end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        """Read the definition on the driver, so executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode each text to token ids and append the end-of-document token."""
        end_token = np.array([self.end_id], ID_TYPE)
        return (np.concatenate([ids, end_token]) for ids in self._ids(texts))

    def _ids(self, texts: pa.Array) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEndTokenizer(DocumentTokenizer):
    """A tokenizer that produces the same ids several times faster by caching word encodings.

    Requires a BPE tokenizer that lowercases, drops whitespace, splits letters from punctuation and
    marks the last token of each word with an end-of-word suffix.
    """

    def _ids(self, texts: pa.Array) -> list[np.ndarray]:
        word_offsets, words = split_words(_separate_punctuation(self._lowered(texts)))
        offsets, ids = from_binary(concatenate(word_offsets, self._memory.ids(words)))
        return np.split(ids, offsets[1:-1])

    def _lowered(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters, skipping texts that contain a special token in any casing.

        Special tokens are case-sensitive, so lowercasing could change whether they match.
        """
        lowercased = pc.ascii_lower(texts)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            contains_token = pc.match_substring(lowercased, token.content.lower())
            lowercased = pc.if_else(contains_token, texts, lowercased)
        return lowercased

    @cached_property
    def _memory(self) -> WordEncodingCache:
        return WordEncodingCache(self._encode_words)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        suffix = self._tokenizer.model.end_of_word_suffix
        return np.array([token.endswith(suffix) for token in tokens])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        encoded_batches = [
            encode(batch)
            for encode, mask in (
                (self._apart, ~is_alpha),
                (self._as_one_text, is_alpha),
            )
            for batch in batched(np.asarray(words.filter(mask)), _WORDS_PER_CALL)
        ]
        return pa.concat_arrays(encoded_batches).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _as_one_text(self, words: tuple[str, ...]) -> pa.Array:
        """Encode alphabetic words as one string, then split the ids at end-of-word tokens.

        Each word has at least one such token, so the boundaries are unambiguous when the counts
        match. Otherwise, fall back to pre-tokenised encoding.
        """
        ids = super()._ids(pa.array([" ".join(words)]))[0]
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_binary(np.r_[0, end_offsets], ids)
            if len(end_offsets) == len(words)
            else self._apart(words)
        )

    def _apart(self, words: tuple[str, ...]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        return to_binary(lengths_to_offsets(lengths), np.array(encoding.ids, ID_TYPE))


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following ``.`` or ``,`` to reduce word cardinality."""
    offsets, data = from_binary(texts, np.dtype(np.uint8))
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_indices = punct_indices[
        (ord("a") <= data[punct_indices - 1]) & (data[punct_indices - 1] <= ord("z"))
    ]
    spaced = np.insert(data, punct_indices, ord(" "))
    return to_binary(offsets + np.searchsorted(punct_indices, offsets), spaced).view(
        pa.string()
    )
