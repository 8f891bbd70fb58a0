"""A linear-chain conditional random field (CRF) with binary tags and 64-bit features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_LOG_POTENTIAL = 40.0


class SequenceBatch(NamedTuple):
    """Concatenated sequences, with one ``features`` column and one ``is_first`` flag per token."""

    features: np.ndarray
    is_first: np.ndarray


@dataclass
class LinearChainCRF:
    """A binary CRF in which a tag sequence's log-potential is a sum over the tokens tagged 1.

    Each contributes ``bias``, the ``weights`` of its ``features``, and the transition score
    ``bond`` if the previous tag is also 1. With two tags, other transition scores are redundant.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bond: float

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full sequence."""
        feature_indices = pc.index_in(
            batch.features.ravel(), pa.array(self.features)
        ).fill_null(-1)
        weights = np.append(self.weights, 0)[feature_indices.to_numpy()].reshape(
            batch.features.shape
        )
        return forward_backward(
            self.bias + weights.sum(axis=0), self.bond, batch.is_first
        )[0]


def forward_backward(
    scores: np.ndarray, transition_score: float, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the unary marginals ``P(y[t] = 1)`` and pairwise ``P(y[t - 1] = y[t] = 1)``."""
    if not len(scores):
        return np.zeros(0), np.zeros(0)
    emissions = np.exp(scores.clip(-_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL))
    transitions = np.where(is_first, 1.0, np.exp(transition_score))
    forward = _compute_forward_odds(
        emissions * transitions, emissions, np.ones(len(emissions))
    )
    backward = _compute_forward_odds(
        (emissions * np.roll(transitions, -1))[::-1],
        emissions[::-1],
        np.ones(len(emissions)),
    )[::-1]
    odds = forward * backward / emissions
    unary_marginals = odds / (1 + odds)
    prev_odds = np.roll(forward, 1) * transitions
    return unary_marginals, np.where(
        is_first, 0, unary_marginals * prev_odds / (1 + prev_odds)
    )


def fit(
    features: np.ndarray,
    batches: Iterable[tuple[SequenceBatch, np.ndarray]],
    bias: float,
    learning_rate: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood, with one AdaGrad step per batch.

    Batches refer to features by their index in ``features``. The ``bias`` is not trained; it is
    the score of a token whose features are all unknown.
    """
    weights = np.zeros(len(features))
    grad_sq_sum = np.ones(len(features))
    transition_score = 0.0
    transition_grad_sq_sum = 1.0
    for batch, tags in batches:
        scores = bias + weights[batch.features].sum(axis=0)
        unary_marginals, pairwise_marginals = forward_backward(
            scores, transition_score, batch.is_first
        )
        residuals = tags - unary_marginals
        active_tokens = np.flatnonzero(np.abs(residuals) > 1e-4)
        active_features, inverse = np.unique(
            batch.features[:, active_tokens].ravel(), return_inverse=True
        )
        gradient = np.bincount(
            inverse, np.tile(residuals[active_tokens], len(batch.features))
        )
        grad_sq_sum[active_features] += gradient**2
        weights[active_features] += (
            learning_rate * gradient / np.sqrt(grad_sq_sum[active_features])
        )

        transition_gradient = (
            np.sum(tags & np.roll(tags, 1) & ~batch.is_first) - pairwise_marginals.sum()
        )
        transition_grad_sq_sum += transition_gradient**2
        transition_score += (
            learning_rate * transition_gradient / transition_grad_sq_sum**0.5
        )
    return LinearChainCRF(
        features[weights != 0], weights[weights != 0], bias, transition_score
    )


def _compute_forward_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` with ``x[-1] = 0``.

    This is the forward recursion for the odds of tag 1 versus tag 0. Two steps compose into one of
    the same form, so a parallel prefix scan needs only O(log n) vectorised passes for n tokens.
    """
    if len(a) == 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    odds = np.empty(len(a))
    odds[0] = b[0]
    odds[odd] = _compute_forward_odds(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    odds[2::2] = (a[2::2] * odds[1:-1:2] + b[2::2]) / (c[2::2] * odds[1:-1:2] + 1)
    return odds
