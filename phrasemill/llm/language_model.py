"""Train a recurrent language model on the corpus and use it to score whole documents.

Every word has a nonzero probability. Frequent words have their own symbol in the network. Other
words map to a suffix class: the network predicts the class, and its probability is divided among
the words by count. Word counts stay in a table, so the vocabulary need not fit on one machine.

Training runs for one epoch, split into a few phases. In each phase, all tasks start from the same
network and train on their own partition, then their parameters are averaged (iterative parameter
mixing; McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from phrasemill.llm import ragged
from phrasemill.llm.gru import GRUNetwork, Trainer
from phrasemill.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_partitions,
)
from phrasemill.llm.token_ids import from_binary, to_binary
from phrasemill.llm.words import mix, split_words
from phrasemill.session import task_count
from phrasemill.workspace import materialize_as_table

SMOOTHING = 0.1

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_N_SUFFIX_CLASSES = 24
_SYMBOL_TYPE = np.dtype("<u2")
_MAX_SHARED_WORD_BYTES = 64

# Training phase boundaries, in 64ths of the documents. Early phases are short so that hidden units
# are aligned across tasks before their parameters diverge.
_PHASE_ENDS = (0, 4, 16, 64)

_BATCH_BYTES = 4 << 20
_POOL_TOKENS = 6_000_000
_PARAMETERS_PER_CHUNK = 1024
_KEYS_PER_SHARD = 16

_WORD_COUNTS_SCHEMA = (
    "shard int, words array<struct<word: string, ending: int, n: long>>"
)
_ENCODED_SCHEMA = (
    "doc_id long, is_training boolean, symbols binary, n_tokens long, n_known long, "
    "log_counts double, log_shares double, rare array<string>"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model hyperparameters. None of these limits causes words or documents to be dropped.

    The ``symbol_words`` most frequent words with at least ``min_count`` occurrences get their own
    symbols, grouped into at most ``classes`` classes. Counts for the top ``shared_words`` words are
    broadcast; the rest are looked up with a join.
    """

    width: int = 16
    symbol_words: int = 4096
    min_count: int = 5
    classes: int = 24
    window: int = 16
    learning_rate: float = 0.2
    shared_words: int = 200_000

    def __post_init__(self):
        if not 0 < self.symbol_words <= np.iinfo(_SYMBOL_TYPE).max - _N_SUFFIX_CLASSES:
            raise ValueError(
                "symbol_words must be positive, and symbols must fit in 16 bits."
            )


class Vocabulary:
    """The most frequent ``words``, their ``counts``, and the mapping from any word to a symbol.

    The first ``own_symbols`` words, starting with the end token, have dedicated symbols. The
    remaining symbols represent suffix classes.
    """

    def __init__(self, counts: DataFrame, settings: LanguageModelConfig):
        suffix_totals = counts.groupBy("ending").agg(F.sum("n"), count("*")).collect()
        self.tokens, self.distinct = (
            sum(row[column] for row in suffix_totals) for column in (1, 2)
        )

        # At most ``max_candidates`` words can reach this count, which bounds the top-k sort.
        max_candidates = 50 * settings.shared_words
        is_end = col("word") == _END_TOKEN
        is_frequent = is_end | (
            col("n") >= max(settings.min_count, self.tokens / max_candidates)
        )
        candidates = counts.where(
            is_frequent & (octet_length("word") <= _MAX_SHARED_WORD_BYTES)
        )
        ranked = candidates.orderBy(is_end.desc(), desc("n"), "word").select(
            "word", "n"
        )
        top_words = ranked.limit(settings.shared_words).toArrow()
        if not top_words.num_rows:
            top_words = pa.table({"word": [_END_TOKEN], "n": [0]})
        self.words = top_words["word"].combine_chunks()
        self.counts = top_words["n"].to_numpy()
        self.own_symbols = min(len(self.words), settings.symbol_words)

        # Each suffix class reserves mass for one unknown word and excludes words that have a
        # dedicated symbol.
        word_freqs = self.counts[: self.own_symbols] + SMOOTHING
        suffix_freqs = np.full(_N_SUFFIX_CLASSES, SMOOTHING)
        for suffix, n_tokens, n_distinct in suffix_totals:
            excluded = self.counts[: len(word_freqs)][
                _compute_suffix_classes(self.words[: len(word_freqs)]) == suffix
            ]
            suffix_freqs[suffix] += (
                n_tokens - excluded.sum() + SMOOTHING * (n_distinct - len(excluded))
            )
        self.frequencies = np.concatenate([word_freqs, suffix_freqs])

    def class_offsets(self, n_classes: int) -> np.ndarray:
        """Return class boundaries that balance the sum of square-root frequencies per class.

        The end token gets its own class, and the suffix symbols share another.
        """
        cumulative_mass = np.cumsum(np.sqrt(self.frequencies[: self.own_symbols]))
        boundaries = np.searchsorted(
            cumulative_mass,
            cumulative_mass[-1] * np.arange(n_classes - 1) / (n_classes - 1),
        )
        return np.unique([0, 1, *boundaries, self.own_symbols, len(self.frequencies)])

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and counts of ``words``, which must be distinct.

        Words outside the broadcast vocabulary get a count of 0, even if they are in the table.
        """
        matches = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        ranks = np.full(len(words), -1)
        ranks[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        has_own_symbol = (ranks >= 0) & (ranks < self.own_symbols)
        symbols = np.where(
            has_own_symbol, ranks, self.own_symbols + _compute_suffix_classes(words)
        )
        return symbols.astype(_SYMBOL_TYPE), np.where(ranks >= 0, self.counts[ranks], 0)


@dataclass
class LanguageModel:
    """A fitted model: training counts (``word``, ``n``), vocabulary, network and encoded corpus."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: GRUNetwork
    corpus: DataFrame


def fit_language_model(
    documents: DataFrame,
    settings: LanguageModelConfig = LanguageModelConfig(),
    held_out: Column | None = None,
) -> LanguageModel:
    """Count tokens and train for one epoch on all documents that are not ``held_out``.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end token. Null text is
    treated as empty, and duplicate rows are counted each time. Counts are exact; the trained
    network also depends on the input partitioning.
    """
    is_training = lit(True) if held_out is None else held_out.eqNullSafe(False)
    texts = select_id_and_text(documents, is_training.alias("is_training"))
    counts = materialize_as_table(_count_words(texts.where("is_training")))
    vocabulary = Vocabulary(counts, settings)
    corpus = _encode_documents(texts, vocabulary)

    offsets = vocabulary.class_offsets(settings.classes)
    network = GRUNetwork.from_frequencies(
        offsets, settings.width, vocabulary.frequencies
    )
    bucket = pmod(xxhash64("doc_id"), lit(_PHASE_ENDS[-1]))
    for start, end in pairwise(_PHASE_ENDS):
        phase_documents = corpus.where(
            col("is_training") & bucket.between(start, end - 1)
        )
        network = _train(phase_documents.select("symbols"), network, settings)
    return LanguageModel(counts, vocabulary, network, corpus)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
    ``base_score`` is the log10 probability under a unigram model with additive ``SMOOTHING``.

    Null or empty text is scored as a single end token. Duplicate rows and rows with a null id are
    scored normally. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents, lit(False).alias("is_training"))
    return _score_encoded_documents(_encode_documents(texts, model.vocabulary), model)


def score_corpus(model: LanguageModel) -> DataFrame:
    """Score all documents passed to ``fit_language_model`` without rereading their text.

    See ``score_documents`` for the output columns.
    """
    return _score_encoded_documents(model.corpus, model)


def _count_words(texts: DataFrame) -> DataFrame:
    """Count words with map-side aggregation, shuffling each shard's partial counts as one row."""
    n_shards = task_count(texts.sparkSession)
    partial_counts = map_partitions(
        texts,
        lambda batches: _count(batches, n_shards),
        _WORD_COUNTS_SCHEMA,
        _BATCH_BYTES,
    )
    shuffled = partial_counts.repartition(n_shards, "shard").select(
        "shard", inline("words")
    )
    return (
        shuffled.groupBy("shard", "word", "ending")
        .agg(F.sum("n").alias("n"))
        .drop("shard")
    )


def _encode_documents(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    vocabulary_bc = texts.sparkSession.sparkContext.broadcast(vocabulary)
    encoded = map_batches(
        texts,
        lambda batch: _encode(batch, vocabulary_bc.value),
        _ENCODED_SCHEMA,
        _BATCH_BYTES,
    )
    return materialize_as_table(
        encoded.withColumn("row", monotonically_increasing_id())
    )


def _score_encoded_documents(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    network_bc = encoded.sparkSession.sparkContext.broadcast(model.network)
    predictions = map_partitions(
        encoded.select("row", "symbols"),
        lambda batches: _predict(batches, network_bc.value),
        "row long, log_symbols double",
        _BATCH_BYTES,
    )

    # Rare words are encoded as unknown. Correct the score for those found in the counts table.
    rare_words = encoded.select("row", explode("rare").alias("word"))
    known_by_row = (
        rare_words.join(model.counts.hint("shuffle_hash"), "word")
        .repartition("row")
        .groupBy("row")
    )
    log_gain = F.sum(log10(1 + col("n") / SMOOTHING))
    corrections = known_by_row.agg(
        count("*").alias("rare_known"), log_gain.alias("rare_gain")
    )

    vocabulary = model.vocabulary
    log_total = float(
        np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    )
    score_terms = encoded.join(predictions, "row").join(corrections, "row", "left")
    return score_terms.fillna(0, ["rare_known", "rare_gain"]).select(
        "doc_id",
        "n_tokens",
        expr("n_known + rare_known AS n_known"),
        (expr("log_counts + rare_gain") - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        expr("log_symbols + log_shares + rare_gain AS score"),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize and dictionary-encode texts, returning offsets, token codes and the dictionary."""
    offsets, words = split_words(pc.ascii_lower(texts.cast(pa.string())))
    encoded = words.dictionary_encode()
    codes = np.insert(encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary))
    dictionary = pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])])
    return offsets + np.arange(len(offsets)), codes, dictionary


def _compute_suffix_classes(words: pa.Array) -> np.ndarray:
    """Bucket words by their last two bytes, a good signal of language, grammar and punctuation."""
    offsets, data = from_binary(words, np.dtype(np.uint8))
    data = np.append(data, np.zeros(2, np.uint8))
    last_byte, prev_byte = (
        np.where(np.diff(offsets) >= n, data[offsets[1:] - n], 0) for n in (1, 2)
    )
    return (
        mix(prev_byte.astype(np.uint64) << 8 | last_byte) % _N_SUFFIX_CLASSES
    ).astype(np.int32)


def _batch_by_size(
    sized_items: Iterable[tuple[int, object]], target_size: int
) -> Iterator[list]:
    """Batch the items of ``(size, item)`` pairs, flushing once a batch reaches ``target_size``."""
    batch, batch_size = [], 0
    for size, item in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _count(batches: Batches, n_shards: int) -> Iterator[Columns]:
    def iter_batch_counts() -> Iterator[tuple[int, pa.Table]]:
        for batch in batches:
            _, codes, words = _tokens(batch["text"])
            yield words.nbytes, pa.table({"word": words, "n": np.bincount(codes)})

    for tables in _batch_by_size(iter_batch_counts(), 2 * _BATCH_BYTES):
        counts = pa.concat_tables(tables)
        encoded = counts["word"].combine_chunks().dictionary_encode()
        totals = np.bincount(encoded.indices, counts["n"]).astype(np.int64)
        words = encoded.dictionary
        shard_keys = _hash_words(words) % np.uint64(_KEYS_PER_SHARD * n_shards)
        order = np.argsort(shard_keys)
        fields = {
            "word": words.take(order),
            "ending": _compute_suffix_classes(words)[order],
            "n": totals[order],
        }
        offsets = ragged.run_offsets(shard_keys[order])
        words_by_shard = ragged.to_struct_lists(offsets, **fields)
        yield {"shard": shard_keys[order[offsets[:-1]]], "words": words_by_shard}


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a cheap hash from each word's length and eight evenly spaced bytes."""
    offsets, data = from_binary(words, np.dtype(np.uint8))
    lengths, data = np.diff(offsets), np.append(data, np.uint8(0))
    sampled_bytes = np.column_stack(
        [data[offsets[:-1] + lengths * i // 8] for i in range(8)]
    )
    return mix(sampled_bytes.view(np.uint64).ravel() * lengths.astype(np.uint64))


def _train(
    encoded: DataFrame, initial_network: GRUNetwork, settings: LanguageModelConfig
) -> GRUNetwork:
    network_bc = encoded.sparkSession.sparkContext.broadcast(initial_network)
    chunk_schema = "chunk int, tokens long, weighted array<double>"
    parameter_chunks = map_partitions(
        encoded,
        lambda batches: _train_partition(batches, network_bc.value, settings),
        chunk_schema,
        _BATCH_BYTES,
    )
    sums = map_partitions(
        parameter_chunks.repartition("chunk"), _sum_parameter_chunks, chunk_schema
    ).toArrow()
    network_bc.destroy()
    if not sums.num_rows:
        return initial_network
    _, weighted_params = ragged.from_lists(sums.sort_by("chunk")["weighted"])
    return initial_network.with_parameters(weighted_params / sums["tokens"][0].as_py())


def _iter_symbol_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    sized_batches = (
        (batch.nbytes // _SYMBOL_TYPE.itemsize, batch) for batch in batches
    )
    for merged_batch in map(
        pa.concat_batches, _batch_by_size(sized_batches, _POOL_TOKENS)
    ):
        yield merged_batch, *from_binary(merged_batch["symbols"], _SYMBOL_TYPE)


def _train_partition(
    batches: Batches, initial_network: GRUNetwork, settings: LanguageModelConfig
) -> Iterator[Columns]:
    network = initial_network.with_parameters(initial_network.parameters)
    n_tokens = 0
    trainer = Trainer(network, settings.window, settings.learning_rate)
    for _, _, symbols in _iter_symbol_batches(batches):
        # Square-root scaling gives larger inputs both more steps and wider, more efficient batches.
        trainer.learn(symbols, lanes=1 + int(len(symbols) ** 0.5 / 3))
        n_tokens += len(symbols)
    if n_tokens:
        weighted_params = n_tokens * network.parameters.astype(np.float64)
        chunks = np.array_split(
            weighted_params, -(-len(weighted_params) // _PARAMETERS_PER_CHUNK)
        )
        yield {
            "chunk": range(len(chunks)),
            "tokens": [n_tokens] * len(chunks),
            "weighted": chunks,
        }


def _sum_parameter_chunks(batches: Batches) -> Iterator[Columns]:
    token_counts = defaultdict(int)
    sums = defaultdict(float)
    for batch in batches:
        for chunk_id, n_tokens, weighted_params in zip(
            *(c.to_numpy(zero_copy_only=False) for c in batch.columns)
        ):
            token_counts[chunk_id] += n_tokens
            sums[chunk_id] += weighted_params
    yield {
        "chunk": list(sums),
        "tokens": list(token_counts.values()),
        "weighted": list(sums.values()),
    }


def _predict(batches: Batches, network: GRUNetwork) -> Iterator[Columns]:
    for batch, offsets, symbols in _iter_symbol_batches(batches):
        log_likelihoods = network.log_likelihoods(symbols, offsets)
        yield {"row": batch["row"], "log_symbols": log_likelihoods / np.log(10)}


def _encode(batch: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    """Encode each text as symbols, summing its log word counts and log P(word | symbol)."""
    offsets, codes, words = _tokens(batch["text"])
    symbols, counts = vocabulary.look_up(words)
    log_counts = np.log10(counts + SMOOTHING)
    log_shares = log_counts - np.log10(vocabulary.frequencies[symbols])
    rare_positions = np.flatnonzero((counts == 0).take(codes))
    rare_offsets = np.searchsorted(rare_positions, offsets)
    return {
        "doc_id": batch["doc_id"],
        "is_training": batch["is_training"],
        "symbols": to_binary(offsets, symbols.take(codes)),
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - rare_offsets),
        "log_counts": np.add.reduceat(log_counts.take(codes), offsets[:-1]),
        "log_shares": np.add.reduceat(log_shares.take(codes), offsets[:-1]),
        "rare": ragged.to_lists(rare_offsets, words.take(codes[rare_positions])),
    }
