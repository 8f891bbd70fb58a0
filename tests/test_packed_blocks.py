"""A matrix indexes its terms once, and batched topic inference matches per-post inference."""

import numpy as np
import pytest

from phrasemill.models import topics


def test_converged_post_keeps_its_topic_mixture_while_others_iterate():
    rng = np.random.default_rng(0)
    term_counts = rng.integers(1, 4, (7, 200))
    term_probs = rng.random((7, 5, 200)) ** 3
    for post, mixture in enumerate(
        topics._infer_topic_shares(term_counts, term_probs).T
    ):
        prev_shares = np.zeros(5)
        shares = np.full(5, 0.2)
        post_probs = term_probs[..., post]
        while np.abs(shares - prev_shares).max() > 1e-3:
            topic_counts = (
                shares * (term_counts[:, post] / (post_probs @ shares) @ post_probs)
                + 0.1
            )
            prev_shares = shares
            shares = topic_counts / topic_counts.sum()
        assert mixture == pytest.approx(shares, abs=1e-12)
