"""Executor-side functions for substring deduplication: sketching, comparison and span removal."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phrasemill.llm import ragged
from phrasemill.llm.components import build_root_edges, merge_roots
from phrasemill.llm.minhash import compute_band_keys, required_bands
from phrasemill.llm.tasks import Columns
from phrasemill.llm.words import SliceHashes, WordSpans

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_MATRIX_COLUMNS = 2048

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed_words": pa.int32(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class DedupRules:
    """Thresholds for duplicate detection. Spans shorter than ``min_words`` are ignored.

    A line of at least ``min_words`` words is a paragraph. Consecutive shorter lines, as in wrapped
    text, are merged up to the next blank line. Consecutive blocks that are still too short are
    merged in turn.

    Two paragraphs are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``min_jaccard``. The number of LSH bands, each of ``band_rows``
    rows, is chosen to achieve ``recall`` for pairs exactly at that threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_jaccard: float = 0.8
    recall: float = 0.999
    band_rows: int = 4

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must lie between 1 and min_words.")

    @property
    def bands(self) -> int:
        """The number of MinHash bands."""
        return required_bands(self.min_jaccard, self.band_rows, self.recall)


class _HashedTextBatch:
    """A batch of texts represented as one flat sequence of word hashes."""

    def __init__(self, rules: DedupRules, texts: pa.Array):
        self._rules = rules
        self._words = WordSpans(texts.to_pylist())
        self.offsets = self._words.offsets
        self.hashes = SliceHashes(self._words.hashes())

    def within_text(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert sorted batch-level word indices to list offsets and text-relative indices."""
        offsets = np.searchsorted(word_indices, self.offsets)
        return offsets, word_indices - np.repeat(self.offsets[:-1], np.diff(offsets))

    def within_batch(
        self, runs: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, batch-level start index and length of each run of words."""
        text_indices = ragged.owners(pc.list_value_length(runs).fill_null(0).to_numpy())
        starts, lengths = (
            runs.flatten().field(name).to_numpy() for name in ("start", "length")
        )
        return text_indices, self.offsets[text_indices] + starts, lengths

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each paragraph of at least ``min_words`` words."""
        line_feeds = np.flatnonzero(self._words.code_points == ord("\n"))
        line_starts, newline_counts = np.unique_counts(
            np.searchsorted(self._words.starts, line_feeds)
        )
        boundaries = self.offsets
        # Split off long lines first, then long blocks. The text between them is not split further.
        for breaks in (line_starts, line_starts[newline_counts > 1]):
            candidates = np.union1d(boundaries, breaks)
            is_long = np.diff(candidates) >= self._rules.min_words
            boundaries = np.unique(
                np.r_[boundaries, candidates[:-1][is_long], candidates[1:][is_long]]
            )
        has_min_words = np.diff(boundaries) >= self._rules.min_words
        return boundaries[:-1][has_min_words], np.diff(boundaries)[has_min_words]

    def shingles(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat shingle hashes of the given paragraphs and their list offsets."""
        shingle_counts = lengths - self._rules.shingle_words + 1
        shingle_starts = ragged.concat_ranges(starts, shingle_counts)
        return self.hashes.of(
            shingle_starts, shingle_starts + self._rules.shingle_words
        ), ragged.lengths_to_offsets(shingle_counts)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and anchor of every ``min_words``-word window in each text.

        The anchor is the minimum hash of the window's shorter n-grams (winnowing; Schleimer,
        Wilkerson and Aiken, 2003). Identical windows share an anchor, as do most adjacent ones.
        """
        window_size = self._rules.min_words
        starts = ragged.concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - window_size + 1, 0)
        )
        covered = anchor_words = max(window_size // 4, 1)
        ngram_starts = np.arange(self.offsets[-1] - anchor_words + 1)
        min_hashes = self.hashes.of(ngram_starts, ngram_starts + anchor_words).view(
            np.int64
        )
        while covered < window_size:
            step = min(covered - anchor_words + 1, window_size - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return starts, min_hashes[starts]


def sketch(rules: DedupRules, batch: pa.RecordBatch) -> Columns:
    """Compute each text's anchors and paragraphs, with content hashes (``node``) and band keys."""
    texts = _HashedTextBatch(rules, batch["text"])
    starts, lengths = texts.paragraphs()
    band_keys = compute_band_keys(
        *texts.shingles(starts, lengths), rules.bands, rules.band_rows
    )
    offsets, relative_starts = texts.within_text(starts)
    paragraphs = ragged.to_struct_lists(
        offsets,
        start=relative_starts,
        length=lengths,
        node=texts.hashes.of(starts, starts + lengths).view(np.int64),
        bands=ragged.to_lists(
            np.arange(len(band_keys) + 1) * rules.bands, band_keys.ravel()
        ),
    )
    window_starts, anchors = texts.windows()
    run_offsets = _anchor_run_offsets(window_starts, anchors)[:-1]
    anchor_lists = ragged.to_lists(
        texts.within_text(window_starts[run_offsets])[0], anchors[run_offsets]
    )
    return {
        **_get_key_columns(batch),
        "paragraphs": paragraphs,
        "anchors": anchor_lists,
    }


def shingle_sets(rules: DedupRules, batch: pa.RecordBatch) -> Columns:
    """Return one row per paragraph in the ``wanted`` column, with its shingle hashes."""
    texts = _HashedTextBatch(rules, batch["text"])
    text_indices, starts, lengths = texts.within_batch(batch["wanted"])
    hashes, offsets = texts.shingles(starts, lengths)
    return {
        "node": batch["wanted"].flatten().field("node"),
        "least": batch["doc_id"].take(text_indices),
        "shingles": ragged.to_lists(offsets, hashes.view(np.int64)),
    }


def anchored_stretches(rules: DedupRules, batch: pa.RecordBatch) -> Columns:
    """Return one row per run of consecutive ``windows`` that share an anchor (``bucket``).

    A window is included only if its anchor is one of the shared ``anchors`` and it is not fully
    contained in any of its text's removed ``runs``.
    """
    texts = _HashedTextBatch(rules, batch["text"])
    _, removed_starts, removed_lengths = texts.within_batch(batch["runs"])
    is_removed = np.zeros(texts.offsets[-1], bool)
    is_removed[
        ragged.concat_ranges(removed_starts, removed_lengths - rules.min_words + 1)
    ] = True
    window_starts, anchors = texts.windows()
    is_candidate = (
        np.asarray(pc.is_in(anchors, batch["anchors"].flatten()))
        & ~is_removed[window_starts]
    )
    window_starts = window_starts[is_candidate]
    anchors = anchors[is_candidate]

    offsets = _anchor_run_offsets(window_starts, anchors)
    starts = window_starts[offsets[:-1]]
    lengths = np.diff(offsets) + rules.min_words - 1
    text_offsets, relative_starts = texts.within_text(starts)
    window_hashes = texts.hashes.of(
        window_starts, window_starts + rules.min_words
    ).view(np.int64)
    return {
        **_get_key_columns(
            batch.select(["doc_id", "version"]).take(
                ragged.owners(np.diff(text_offsets))
            )
        ),
        "start": relative_starts,
        "length": lengths,
        "node": texts.hashes.of(starts, starts + lengths).view(np.int64),
        "bucket": anchors[offsets[:-1]],
        "windows": ragged.to_lists(offsets, window_hashes),
    }


def _anchor_run_offsets(window_starts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return ragged.run_offsets(anchors + window_starts - np.arange(len(window_starts)))


def link_alike(rules: DedupRules, tiles: pa.RecordBatch) -> Columns:
    """Build spanning edges between each tile's paragraphs using exact Jaccard similarity."""
    set_sizes, shingles = ragged.from_lists(tiles["shingles"])
    offsets = ragged.lengths_to_offsets(set_sizes)
    sides = tiles["side"].to_numpy()
    roots = np.arange(len(set_sizes))
    for start, end in pairwise(ragged.run_offsets(tiles["tile"].to_numpy())):
        left, right = (np.flatnonzero(sides[start:end] & side) for side in (1, 2))
        tile_set_sizes = set_sizes[start:end]
        overlaps = _count_overlaps(
            shingles[offsets[start] : offsets[end]], tile_set_sizes, left, right
        )
        a, b = np.nonzero(
            overlaps / (tile_set_sizes[left, None] + tile_set_sizes[right] - overlaps)
            >= rules.min_jaccard
        )
        roots[start:end] = start + merge_roots(
            np.arange(end - start), left[a], right[b]
        )
    return build_root_edges(tiles["node"].to_numpy(), tiles["least"].to_numpy(), roots)


def _count_overlaps(
    elements: np.ndarray, set_sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` and ``right`` set. Not valid for self-pairs."""
    _, inverse, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[inverse]
    rows = ragged.owners(set_sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[inverse[is_shared]]
    width = np.count_nonzero(frequencies > 1)
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for chunk_start in range(0, width, _MATRIX_COLUMNS):
        matrix = np.zeros(
            (len(set_sizes), min(_MATRIX_COLUMNS, width - chunk_start)), np.float32
        )
        in_chunk = (chunk_start <= columns) & (columns < chunk_start + _MATRIX_COLUMNS)
        matrix[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int32)
    return overlaps


def cut(batch: pa.RecordBatch) -> pa.Array:
    """Remove the word runs in ``repeats`` from each ``text``. Rows without any yield null."""
    rows = zip(batch["text"].to_pylist(), batch["repeats"].to_pylist())
    return pa.array(
        [_remove_duplicate_spans(text, runs) if runs else None for text, runs in rows],
        _REMOVAL_RESULT_TYPE,
    )


def _remove_duplicate_spans(text: str, duplicate_runs: list[dict]) -> dict:
    word_spans = np.fromiter(
        (word.span() for word in _WORD_PATTERN.finditer(text)), (np.int64, 2)
    )
    is_removed = np.zeros(len(word_spans), bool)
    for run in duplicate_runs:
        is_removed[run["start"] : run["start"] + run["length"]] = True

    spans = []
    for start_word, end_word in np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).reshape(-1, 2):
        start, end = word_spans[start_word, 0], word_spans[end_word - 1, 1]
        gap_start = word_spans[start_word - 1, 1] if start_word else 0
        gap_end = word_spans[end_word, 0] if end_word < len(word_spans) else len(text)
        # Keep the whitespace on one side, preferring a line break. Keep none at either end of the text.
        if not start_word or end_word == len(word_spans):
            spans.append((gap_start, gap_end))
        elif "\n" in text[gap_start:start]:
            spans.append((start, gap_end))
        else:
            spans.append((gap_start, end))
    retained_spans = np.r_[0, np.ravel(spans), len(text)].reshape(-1, 2)
    deduped_text = "".join(text[start:end] for start, end in retained_spans)
    return {"text": deduped_text, "removed_words": is_removed.sum(), "spans": spans}


def _get_key_columns(batch: pa.RecordBatch) -> Columns:
    return {"doc_id": batch["doc_id"], "version": batch["version"]}
