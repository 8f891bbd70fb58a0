"""A GRU language model (Cho et al., 2014) with a class-factored softmax.

A symbol's probability is ``P(class) * P(symbol | class)`` (Goodman, 2001), so each token needs only
two small softmaxes. Arrays have one column per lane, that is, per sequence in the batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# End-of-sequence symbol. As an input, it resets the hidden state to start the next sequence.
END_SYMBOL = 0

_SCORING_BATCH_SIZE = 1024
_SCORING_TOKENS = 16_384
_MAX_SCORING_WINDOW = 256

# The class logits for this many tokens fit in a CPU core's cache.
_CACHED_TOKENS = 2048

# Logits guaranteed to be within this bound can be exponentiated without subtracting the maximum.
_MAX_SAFE_LOGIT = 60


class LayerWeights(NamedTuple):
    """Per-layer views of a flat vector. Matrices with an extra last column store biases in it.

    The rows of ``inputs`` and ``recurrent`` feed the update gate, reset gate and candidate state.
    """

    embeddings: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class GRUNetwork:
    """A GRU model whose class ``c`` contains symbols ``class_offsets[c]:class_offsets[c + 1]``."""

    def __init__(
        self,
        class_offsets: np.ndarray,
        width: int,
        parameters: np.ndarray | None = None,
    ):
        self.class_offsets = class_offsets
        self.width = width
        n_symbols = int(class_offsets[-1])
        n_classes = len(class_offsets) - 1
        self._classes = np.repeat(
            np.arange(n_classes, dtype=np.int16), np.diff(class_offsets)
        )
        self._shapes = [(n_symbols, width), (3 * width, width + 1), (3 * width, width)]
        self._shapes += [(n_classes, width + 1), (n_symbols, width + 1)]
        n_parameters = sum(map(math.prod, self._shapes))
        self.parameters = (
            np.zeros(n_parameters, np.float32) if parameters is None else parameters
        )

    @classmethod
    def from_frequencies(
        cls,
        class_offsets: np.ndarray,
        width: int,
        frequencies: np.ndarray,
        seed: int = 0,
    ) -> GRUNetwork:
        """Create a randomly initialised network with output biases set from unigram frequencies."""
        network = cls(class_offsets, width)
        rng = np.random.default_rng(seed)
        layers = network.layers(network.parameters)
        for weights in layers.inputs[:, :-1], layers.recurrent:
            weights[:] = rng.normal(0, width**-0.5, weights.shape)
        for weights in layers.embeddings, layers.classes[:, :-1]:
            weights[:] = rng.normal(0, 0.1, weights.shape)
        # Spread the update gate biases so initial memory timescales span one to dozens of tokens.
        layers.inputs[:width, -1] = np.linspace(-2, 3, width)
        class_frequencies = np.add.reduceat(frequencies, class_offsets[:-1])
        layers.classes[:, -1] = np.log(class_frequencies / class_frequencies.sum())
        layers.symbols[:, -1] = np.log(
            frequencies / class_frequencies[network._classes]
        )
        return network

    def with_parameters(self, parameters: np.ndarray) -> GRUNetwork:
        """Return a network with the same architecture and a copy of ``parameters``."""
        return GRUNetwork(self.class_offsets, self.width, parameters.astype(np.float32))

    def layers(self, vector: np.ndarray) -> LayerWeights:
        """Split a flat parameter or gradient vector into per-layer views."""
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self._shapes[:-1]])
        )
        return LayerWeights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each sequence, which must end in ``END_SYMBOL``.

        Sequences are batched by length and scored in windows, with the hidden state carried over.
        """
        layers = self.layers(self.parameters)
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _SCORING_BATCH_SIZE):
            batch = longest_first[batch_start : batch_start + _SCORING_BATCH_SIZE]
            window_start = 0
            state = np.zeros((self.width, len(batch)), self.parameters.dtype)
            while len(batch := batch[lengths[batch] > window_start]):
                max_remaining = lengths[batch[0]] - window_start
                window_size = min(
                    _SCORING_TOKENS // len(batch), _MAX_SCORING_WINDOW, max_remaining
                )
                steps = np.arange(window_start, window_start + window_size)[:, None]
                positions = offsets[batch] + np.minimum(steps, lengths[batch] - 1)
                states = self._run(
                    layers, symbols[positions - 1], state[:, : len(batch)]
                )
                log_probs, _ = self._predict(layers, states, symbols[positions])
                totals[batch] += np.sum(
                    log_probs, axis=0, where=steps < lengths[batch], dtype=float
                )
                state = states[:-1, -1]
                window_start = window_start + window_size
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and the final hidden state.

        Backpropagation is truncated at the window's start, where ``state`` is treated as constant.
        """
        width = self.width
        gradient = np.zeros_like(self.parameters)
        layers = self.layers(self.parameters)
        grads = self.layers(gradient)
        activations = []
        states = self._run(layers, inputs, state, activations)
        _, d_states = self._predict(layers, states, targets, grads)

        d_embedded = np.empty_like(states[:-1])
        d_state = np.zeros(state.shape, state.dtype)
        d_gates = np.empty((3 * width, state.shape[1]), state.dtype)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        for step in reversed(range(len(inputs))):
            embedded, state_mask, prev_state, gates, recurrent_proj, candidate = (
                activations.pop()
            )
            d_state += d_states[step, :, :-1].T
            d_carry = d_state * gates[:width]
            np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, prev_state - candidate, out=d_update)
            np.multiply(d_candidate, recurrent_proj, out=d_reset)
            d_gates[: 2 * width] *= gates - gates * gates
            grads.inputs[:] += d_gates @ embedded
            d_embedded[:, step] = layers.inputs[:, :-1].T @ d_gates
            d_candidate *= gates[width:]
            grads.recurrent[:] += d_gates @ prev_state.T
            d_state = (layers.recurrent.T @ d_gates + d_carry) * state_mask
        input_ids = inputs.ravel().astype(np.intp)
        for unit, row in enumerate(d_embedded):
            grads.embeddings[:, unit] = np.bincount(
                input_ids, row.ravel(), len(self._classes)
            )
        return gradient, states[:-1, -1]

    def _run(
        self,
        layers: LayerWeights,
        inputs: np.ndarray,
        state: np.ndarray,
        activations: list | None = None,
    ) -> np.ndarray:
        """Compute hidden states shaped (unit, step, lane), with a final bias unit fixed at 1."""
        width = self.width
        states = np.empty((width + 1, *inputs.shape), state.dtype)
        states[-1] = 1
        embeddings_with_bias = np.pad(
            layers.embeddings, ((0, 0), (0, 1)), constant_values=1
        )
        for step, state_mask in enumerate((inputs != END_SYMBOL).astype(state.dtype)):
            prev_state = state * state_mask
            embedded = embeddings_with_bias.take(inputs[step], axis=0)
            input_proj = layers.inputs @ embedded.T
            recurrent_proj = layers.recurrent @ prev_state
            gates = input_proj[: 2 * width]
            candidate = input_proj[2 * width :]
            gates += recurrent_proj[: 2 * width]
            candidate += _sigmoid(gates)[width:] * recurrent_proj[2 * width :]
            state = prev_state - np.tanh(candidate, out=candidate)
            state *= gates[:width]
            state = np.add(state, candidate, out=states[:-1, step])
            if activations is not None:
                activations.append(
                    (
                        embedded,
                        state_mask,
                        prev_state,
                        gates,
                        recurrent_proj[2 * width :],
                        candidate,
                    )
                )
        return states

    def _predict(
        self,
        layers: LayerWeights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: LayerWeights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log-probabilities and, if ``grads`` is given, the state gradients.

        Output layer gradients are accumulated into ``grads`` in place.
        """
        order = np.argsort(self._classes.take(targets.ravel()), kind="stable")
        features = states.reshape(self.width + 1, -1).T.take(order, axis=0)
        log_probs = np.zeros(len(order), states.dtype)
        d_features = np.zeros_like(features) if grads else None
        for layer_name, target_indices, slices in self._softmaxes(targets.take(order)):
            layer_weights = getattr(layers, layer_name)
            ones = np.ones(max(layer_weights.shape), states.dtype)
            may_overflow = (
                np.abs(layer_weights) @ ones[: self.width + 1]
            ).max() > _MAX_SAFE_LOGIT
            target_logits = np.zeros_like(log_probs)
            exp_sums = np.ones_like(log_probs)
            for rows, tokens in slices:
                weights = layer_weights[rows]
                scores = weights @ features[tokens].T
                if may_overflow:
                    scores -= scores.max(axis=0)
                target_logits[tokens] = scores.take(target_indices[tokens])
                np.dot(
                    ones[: len(weights)],
                    np.exp(scores, out=scores),
                    out=exp_sums[tokens],
                )
                if grads:
                    scores *= 1 / exp_sums[tokens]
                    scores.ravel()[target_indices[tokens]] -= 1
                    getattr(grads, layer_name)[rows] += scores @ features[tokens]
                    d_features[tokens] += scores.T @ weights
            log_probs += target_logits - np.log(exp_sums)

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        d_states = (
            d_features.take(inverse_order, axis=0).reshape(*targets.shape, -1)
            if grads
            else None
        )
        return log_probs.take(inverse_order).reshape(targets.shape), d_states

    def _softmaxes(self, targets: np.ndarray) -> Iterator[tuple[str, np.ndarray, list]]:
        """Yield each output layer's name, flat target indices and (rows, tokens) slices.

        ``targets`` must be sorted by class.
        """
        classes = self._classes.take(targets)
        offsets = self.class_offsets
        boundaries = np.r_[0 : len(classes) : _CACHED_TOKENS, len(classes)]
        slices = [
            (slice(None), slice(*tokens)) for tokens in pairwise(boundaries.tolist())
        ]
        yield "classes", _flat_score_indices(classes, boundaries), slices

        boundaries = np.searchsorted(
            classes, np.arange(len(offsets), dtype=classes.dtype)
        )
        spans = zip(pairwise(offsets.tolist()), pairwise(boundaries.tolist()))
        slices = [
            (slice(*rows), slice(start, end))
            for rows, (start, end) in spans
            if end > start
        ]
        yield "symbols", _flat_score_indices(
            targets - offsets.take(classes), boundaries
        ), slices


def _flat_score_indices(rows: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return each token's flat index in its chunk's score matrix, given chunk ``boundaries``."""
    sizes = np.diff(boundaries)
    return (
        rows * np.repeat(sizes, sizes)
        + np.arange(len(rows))
        - np.repeat(boundaries[:-1], sizes)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


class Trainer:
    """Trains a network in place with AdaGrad, updating once every ``window`` time steps."""

    def __init__(self, network: GRUNetwork, window: int, learning_rate: float):
        self.network = network
        self._window = window
        self._learning_rate = learning_rate
        self._squares = np.ones_like(network.parameters)

    def learn(self, symbols: np.ndarray, lanes: int) -> None:
        """Train for one pass over ``symbols``, split into ``lanes`` parallel sequences.

        Each text must end in ``END_SYMBOL``. The last lane is padded by wrapping to the start.
        """
        n_steps = -(-len(symbols) // lanes)
        state = np.zeros((self.network.width, lanes), np.float32)
        for start in range(0, n_steps, self._window):
            steps = np.arange(start, min(start + self._window, n_steps))
            positions = steps[:, None] + n_steps * np.arange(lanes)
            inputs, targets = (
                symbols.take(indices, mode="wrap")
                for indices in (positions - 1, positions)
            )
            gradient, state = self.network.gradient(inputs, targets, state)
            self._squares += gradient * gradient
            self.network.parameters -= (
                self._learning_rate * gradient / np.sqrt(self._squares)
            )
