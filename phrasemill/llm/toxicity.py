"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, token labels are
inferred by weak supervision: a token in a toxic document is labelled toxic if its word or stem is
associated with toxic documents far more strongly than chance would explain.
"""

from __future__ import annotations

import pickle
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from phrasemill.functions.expressions import array_literal
from phrasemill.llm import crf, logistic, ragged
from phrasemill.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_column,
    map_partitions,
    text_or_empty,
)
from phrasemill.llm.weak_labels import infer_token_labels
from phrasemill.llm.words import SliceHashes, WordSpans
from phrasemill.workspace import materialize_as_table

THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 4_000
MAX_TRAINING_CHARACTERS = 12_000_000

_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Log-odds for a token with unseen features, low enough that length alone cannot make a text toxic.
_CLEAN_BIAS = -12.0

# Marginals at or above this value count as independent detections; lower ones are background noise.
_DETECTION_THRESHOLD = 0.05

_DEDUP_SHINGLE_WORDS = 5
_TRAINING_STEPS = 300
_WINDOW_TOKENS = 16
_WINDOWS_PER_STEP = 1024

_SCORE_SCHEMA = "doc_id long, score double, spans array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityTagger:
    """A token-level CRF (``field``) and the weights of a document-level logistic regression.

    The weights are for the intercept, the number of toxic words and the length of the text.
    """

    field: crf.LinearChainCRF
    verdict_weights: tuple[float, ...] = (3.0, 0.0, 0.0)


def fit_tagger(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_characters: int = MAX_TRAINING_CHARACTERS,
) -> ToxicityTagger:
    """Train a tagger on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The training sample is capped at ``max_documents`` untruncated texts and ``max_characters``,
    with up to half of each limit per label. Texts are sampled and deduplicated by content hash.
    Null ids and labels are ignored, and conflicting labels resolve to 1. Without usable training
    data, the tagger flags nothing as toxic.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
    texts = select_id_and_text(documents).withColumn("content", xxhash64("text"))
    sizes = texts.select("doc_id", "content", length("text").alias("size"))
    labelled = sizes.where(col("size") <= max_characters // 2).join(
        doc_labels, "doc_id"
    )
    by_content = labelled.where("toxic IN (0, 1)").groupBy("content", "size")
    candidates = materialize_as_table(by_content.agg(F.max("toxic").alias("toxic")))

    selected = []
    for label in (0, 1):
        rows = (
            candidates.where(col("toxic") == label)
            .orderBy("content")
            .take(max_documents // 2)
        )
        cumulative_sizes = accumulate(row.size for row in rows)
        selected += [
            row.asDict()
            for row, n in zip(rows, cumulative_sizes)
            if n <= max_characters // 2
        ]
    if not selected:
        return fit_from_documents([], [])
    selected_array = array_literal(selected, "struct<content: long, toxic: int>")
    sample = texts.join(
        broadcast(documents.sparkSession.tvf.inline(selected_array)), "content"
    )
    sample = (
        sample.drop("doc_id").distinct().repartition(1).sortWithinPartitions("content")
    )
    return pickle.loads(
        map_partitions(sample, _fit_sample, "tagger binary").collect()[0].tagger
    )


def _fit_sample(batches: Batches) -> Iterator[Columns]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    tagger = fit_from_documents(
        [row["text"] for row in rows], [row["toxic"] for row in rows]
    )
    yield {"tagger": [pickle.dumps(tagger)]}


def fit_from_documents(
    texts: Sequence[str], doc_labels: Sequence[int]
) -> ToxicityTagger:
    """Infer token labels from document labels, and fit a tagger to them."""
    vocabulary, sequences, token_counts = _index_token_features(texts)
    dedup_mask = _deduplicate_texts(sequences.features[0], token_counts)
    tags = infer_token_labels(
        sequences.features,
        ragged.owners(token_counts),
        np.array(doc_labels, bool),
        dedup_mask,
    )
    tagger = _fit_from_tags(vocabulary, sequences, tags)

    # Some words are only toxic in context, so calibrate isolated detections on the document labels.
    aggregates = [
        _aggregate_marginals(*_tag_tokens(tagger, list(batch)))
        for batch in batched([*texts, ""], 256)
    ]
    p_any_toxic, doc_features = (
        np.concatenate(parts)[:-1] for parts in zip(*aggregates)
    )
    is_flagged = dedup_mask & (p_any_toxic > 0.5)
    labels = np.array(doc_labels)[is_flagged]
    weights = logistic.fit(
        doc_features[is_flagged],
        labels,
        p_any_toxic[is_flagged],
        tagger.verdict_weights,
    )
    return replace(tagger, verdict_weights=weights)


def fit_from_spans(
    texts: Sequence[str], spans: Sequence[Sequence[tuple[int, int]]]
) -> ToxicityTagger:
    """Fit the CRF to annotated texts. A word is toxic if it starts in a ``(start, end)`` span."""
    words = WordSpans(list(texts), _fold_case)
    tags = np.zeros(len(words.starts), bool)
    for text_start, text_spans in zip(words.text_starts, spans):
        for span in text_spans:
            tags[slice(*np.searchsorted(words.starts, text_start + np.array(span)))] = (
                True
            )
    vocabulary, sequences, _ = _index_token_features(texts)
    return _fit_from_tags(vocabulary, sequences, tags)


def score_toxicity(documents: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and toxic ``spans``.

    The score is the probability that any word is toxic, estimated from the CRF marginals, times the
    probability that the document is toxic given its toxic word count and length. A span is a run of
    words with marginals above 0.5, given as zero-based code point offsets with an exclusive
    ``end``. Texts are not truncated.

    Null texts and texts without words score 0. Duplicate rows and rows with a null id are scored
    like any other. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            **_score_texts(broadcast_tagger.value, batch["text"]),
        }

    return map_batches(select_id_and_text(documents), score_batch, _SCORE_SCHEMA)


def drop_toxic(
    documents: DataFrame, tagger: ToxicityTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def score_batch(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(_score_texts(broadcast_tagger.value, batch["text"])["score"])

    return documents.where(
        map_column(documents, score_batch, "double", text_or_empty()) < threshold
    )


def _tag_tokens(
    tagger: ToxicityTagger, texts: list[str]
) -> tuple[WordSpans, np.ndarray]:
    words = WordSpans(texts, _fold_case)
    return words, tagger.field.marginals(_extract_token_features(words))


def _aggregate_marginals(
    words: WordSpans, marginals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's probability of containing a toxic word, and its document features."""
    lengths = np.diff(words.offsets)
    doc_indices = ragged.owners(lengths)
    is_detected = marginals >= _DETECTION_THRESHOLD
    max_marginals = np.zeros(len(lengths))
    p_none_toxic = np.ones(len(lengths))
    np.maximum.at(max_marginals, doc_indices, marginals)
    np.multiply.at(p_none_toxic, doc_indices[is_detected], 1 - marginals[is_detected])
    expected_counts = np.bincount(
        doc_indices[is_detected], marginals[is_detected], len(lengths)
    )
    doc_features = [
        np.ones(len(lengths)),
        np.log2(np.maximum(expected_counts, 1)),
        np.log1p(lengths / 100),
    ]
    return np.maximum(max_marginals, 1 - p_none_toxic), np.column_stack(doc_features)


def _score_texts(tagger: ToxicityTagger, texts: pa.Array) -> Columns:
    words, marginals = _tag_tokens(tagger, texts.to_pylist())
    p_any_toxic, doc_features = _aggregate_marginals(words, marginals)
    scores = p_any_toxic * logistic.predict_proba(doc_features, tagger.verdict_weights)

    toxic_indices = np.flatnonzero(marginals > 0.5)
    doc_indices = np.searchsorted(words.offsets, toxic_indices, side="right") - 1
    span_offsets = ragged.run_offsets(
        toxic_indices - np.arange(len(toxic_indices)) + doc_indices
    )
    first_tokens = toxic_indices[span_offsets[:-1]]
    last_tokens = toxic_indices[span_offsets[1:] - 1]
    text_starts = words.text_starts[doc_indices[span_offsets[:-1]]]
    spans = ragged.to_struct_lists(
        np.searchsorted(first_tokens, words.offsets),
        start=words.starts[first_tokens] - text_starts,
        end=words.ends[last_tokens] - text_starts,
        score=np.maximum.reduceat(marginals[toxic_indices], span_offsets[:-1]),
    )
    return {"score": scores, "spans": spans}


@cache
def _case_folding_table() -> np.ndarray:
    """Map letters, marks and digits in Unicode planes 0 and 1 to lowercase, and the rest to 0."""
    characters = map(chr, range(0x20001))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ],
        np.uint32,
    )


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    return _case_folding_table().take(code_points, mode="clip")


def _extract_token_features(words: WordSpans) -> crf.SequenceBatch:
    """Hash each word and its prefix stems. A word shorter than the stem length is used whole."""
    hashes = SliceHashes(words.folded)
    ends = [
        words.ends,
        *(np.minimum(words.ends, words.starts + n) for n in _STEM_LENGTHS),
    ]
    features = [
        hashes.of(words.starts, end) + np.uint64(feature_type)
        for feature_type, end in enumerate(ends)
    ]
    is_first = np.zeros(len(words.starts) + 1, bool)
    is_first[words.offsets] = True
    return crf.SequenceBatch(np.array(features), is_first[:-1])


def _index_token_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, crf.SequenceBatch, np.ndarray]:
    """Return the feature vocabulary, dictionary-encoded sequences and token count per text."""
    vocabulary = np.zeros(0, np.uint64)
    encoded_batches = []
    token_counts = []
    for batch in batched([*texts, ""], 256):
        words = WordSpans(list(batch), _fold_case)
        sequences = _extract_token_features(words)
        encoded = pa.array(
            np.append(vocabulary, sequences.features)
        ).dictionary_encode()
        feature_ids = encoded.indices.to_numpy()[len(vocabulary) :].reshape(
            sequences.features.shape
        )
        vocabulary = encoded.dictionary.to_numpy()
        encoded_batches.append((feature_ids, sequences.is_first))
        token_counts.append(np.diff(words.offsets))
    return (
        vocabulary,
        crf.SequenceBatch(*map(np.hstack, zip(*encoded_batches))),
        np.concatenate(token_counts)[:-1],
    )


def _deduplicate_texts(word_ids: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return a mask keeping one text per near-duplicate group, so word counts are not inflated."""
    offsets = ragged.lengths_to_offsets(token_counts)
    starts = np.arange(len(word_ids))
    ends = np.minimum(
        starts + _DEDUP_SHINGLE_WORDS, np.repeat(offsets[1:], token_counts)
    )
    shingle_hashes = SliceHashes(word_ids.astype(np.uint32)).of(starts, ends)
    nonempty_docs = np.flatnonzero(token_counts)
    _, first_indices = np.unique(
        np.minimum.reduceat(shingle_hashes, offsets[nonempty_docs]), return_index=True
    )
    return np.isin(np.arange(len(token_counts)), nonempty_docs[first_indices])


def _fit_from_tags(
    vocabulary: np.ndarray, sequences: crf.SequenceBatch, tags: np.ndarray
) -> ToxicityTagger:
    return ToxicityTagger(
        crf.fit(
            vocabulary,
            _sample_window_batches(sequences, tags) if tags.any() else [],
            _CLEAN_BIAS,
        )
    )


def _sample_window_batches(
    sequences: crf.SequenceBatch, tags: np.ndarray
) -> Iterator[tuple[crf.SequenceBatch, np.ndarray]]:
    """Yield batches of random windows. Toxic tokens are rare, so one in eight is centred on one."""
    rng = np.random.default_rng(0)
    toxic_indices = np.flatnonzero(tags)
    for _ in range(_TRAINING_STEPS):
        starts = rng.integers(len(tags), size=_WINDOWS_PER_STEP)
        starts[::8] = rng.choice(toxic_indices, len(starts[::8])) - _WINDOW_TOKENS // 2
        token_indices = (starts[:, None] + np.arange(_WINDOW_TOKENS)).ravel() % len(
            tags
        )
        is_first = sequences.is_first[token_indices]
        is_first[::_WINDOW_TOKENS] = True
        yield crf.SequenceBatch(sequences.features[:, token_indices], is_first), tags[
            token_indices
        ]
