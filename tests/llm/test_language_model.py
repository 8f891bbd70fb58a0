"""Tests for GRU gradients against finite differences, and scores against a unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from phrasemill.llm.gru import END_SYMBOL, GRUNetwork
from phrasemill.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, tokenize


@pytest.fixture
def network():
    template = GRUNetwork(np.array([0, 1, 4, 9, 10]), width=3)
    return GRUNetwork(
        template.class_offsets,
        3,
        np.random.default_rng(0).normal(size=len(template.parameters)),
    )


def reference_score(network, sequence):
    layers, state, log_likelihood = network.layers(network.parameters), np.zeros(3), 0.0
    for prev_symbol, symbol in zip([END_SYMBOL, *sequence], sequence):
        input_proj = layers.inputs @ np.append(layers.embeddings[prev_symbol], 1)
        hidden_proj = layers.recurrent @ state
        update, reset = np.split(1 / (1 + np.exp(-input_proj[:6] - hidden_proj[:6])), 2)
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * hidden_proj[6:]
        )
        class_scores, symbol_scores = (
            np.exp(weights @ np.append(state, 1)) for weights in layers[-2:]
        )
        class_id = np.searchsorted(network.class_offsets, symbol, side="right") - 1
        in_class_scores = symbol_scores[
            slice(*network.class_offsets[class_id : class_id + 2])
        ]
        log_likelihood += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / in_class_scores.sum()
        )
    return log_likelihood


def test_hidden_state_carries_across_windows(network):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 10, length), END_SYMBOL]
        for length in (0, 900, 5, 255, 256, 5, 300)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    np.testing.assert_allclose(
        actual, [reference_score(network, sequence) for sequence in sequences]
    )


def test_gradient_matches_finite_differences(network):
    sequences = [[3, 7, 9, 1, 2, END_SYMBOL], [5, END_SYMBOL], [8, 8, 4, END_SYMBOL]]
    targets = np.concatenate(sequences).reshape(2, 6).T
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((3, 2))
    )

    def compute_loss(delta):
        perturbed_network = GRUNetwork(
            network.class_offsets, 3, network.parameters + delta
        )
        return -sum(
            reference_score(perturbed_network, sequence) for sequence in sequences
        )

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-6)


def patterned(seed):
    """Generate text made of predictable four-word sequences, each followed by a rare word."""
    rng, words = random.Random(seed), []
    for start in rng.choices(range(0, 40, 4), k=25):
        words += [
            *(f"W{start + step}" for step in range(4)),
            generate_text(rng.randrange(3000), 1),
        ]
    return " ".join(words)


def test_unigram_counts_are_exact_and_network_beats_baseline_on_held_out_texts(spark):
    train_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(patterned, range(400))]),
        (3, "one"),
        (None, "x" * 99),
    ]
    held_out_rows = [(n, patterned(n)) for n in range(1000, 1030)]
    held_out_rows.append((2000, " ".join(map(patterned, range(2000, 2200)))))
    model = fit_language_model(
        documents(spark, train_rows),
        LanguageModelConfig(symbol_words=60, shared_words=200),
    )
    rows = [*train_rows[:12], *train_rows[-2:], *held_out_rows]
    scores = score_documents(documents(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )

    counts = Counter(
        token for _, text in train_rows for token in [*tokenize(text), None]
    )
    assert model.vocabulary.tokens == counts.total()
    for row in scores:
        token_counts = np.array(
            [counts[token] for token in [*tokenize(dict(rows)[row.doc_id]), None]]
        )
        base_score = np.log10(
            (token_counts + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        ).sum()
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score),
        )
        assert -math.inf < row.score < 0
        if (row.doc_id or 0) >= 1000:
            assert row.score > 0.7 * row.base_score


def test_untrained_network_matches_unigram_baseline(spark):
    df = documents(spark, enumerate(map(patterned, range(60))))
    model = fit_language_model(
        df, LanguageModelConfig(symbol_words=20, shared_words=90, learning_rate=0)
    )
    model.network.layers(model.network.parameters).classes[:, :-1] = 0
    for row in score_documents(df, model).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-3)


def test_handles_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    row = score_documents(documents(spark, [(1, "a b")]), model).first()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0
