"""Weak supervision: infer token labels from document-level labels."""

from __future__ import annotations

import numpy as np

# Assumed probability that a document containing an indicator feature is positive.
_ASSUMED_PRECISION = 0.9

# Stems are selected in descending order of precision. Lower tiers only get credit for positive
# documents that higher tiers do not cover; otherwise every stem of an indicator would qualify too.
_PRECISION_TIERS = (0.99, 0.9, 0.7)


def infer_token_labels(
    features: np.ndarray,
    doc_indices: np.ndarray,
    is_positive: np.ndarray,
    is_included: np.ndarray,
) -> np.ndarray:
    """Return a mask of the tokens that explain their document's positive label.

    Each token has a document index and a column of feature ids, with the word id first. Feature
    selection is based on the documents marked in ``is_included``. A feature is an indicator if its
    association with the label is significant after correcting for multiple comparisons. Every
    positive document is assumed to contain an indicator, so the log-likelihood ratio threshold is
    halved for those still uncovered.
    """
    n_features = features.max(initial=0) + 1
    negative_counts = np.zeros(n_features, np.int64)
    positive_docs = []
    positive_features = []
    for row in features:
        pairs = np.unique_counts(
            (doc_indices * n_features + row)[is_included[doc_indices]]
        ).values
        documents, feature_ids = np.divmod(pairs, n_features)
        positive_mask = is_positive[documents]
        negative_counts += np.bincount(
            feature_ids[~positive_mask], minlength=n_features
        )
        positive_docs.append(documents[positive_mask].astype(np.int32))
        positive_features.append(feature_ids[positive_mask].astype(np.int32))
    positive_docs = np.concatenate(positive_docs)
    positive_features = np.concatenate(positive_features)
    positive_counts = np.bincount(positive_features, minlength=n_features)
    if not positive_counts.any() or not negative_counts.any():
        return np.zeros(len(doc_indices), bool)

    # Score features by the log-likelihood ratio (LLR) of "is an indicator" to "occurs at random".
    base_rate = positive_counts.sum() / (positive_counts.sum() + negative_counts.sum())
    precision = max(_ASSUMED_PRECISION, (1 + base_rate) / 2)
    hit_llr, miss_llr = np.log(
        [precision / base_rate, (1 - precision) / (1 - base_rate)]
    )
    is_indicator = np.zeros(n_features, bool)
    tiers = iter(_PRECISION_TIERS)
    occurrences = sum(
        np.bincount(row[is_positive[doc_indices]], minlength=n_features)
        for row in features
    )
    is_word = np.bincount(features[0], minlength=n_features) > 0
    while len(positive_features):
        candidates, hits = np.unique_counts(positive_features)
        misses = negative_counts[candidates]
        tier = next(tiers, None)
        min_precision = np.where(
            is_word[candidates], _PRECISION_TIERS[-1], tier or _PRECISION_TIERS[-1]
        )
        is_precise = (hits > 1) & (hits >= min_precision * (hits + misses))
        llr = np.where(is_precise, hit_llr * hits + miss_llr * misses, -np.inf)
        llr_threshold = np.log(max(np.count_nonzero(hits > 1), 2))
        if tier is not None:
            is_indicator[candidates[llr > llr_threshold]] = True
        elif llr.max() > llr_threshold / 2:
            is_indicator[candidates[np.lexsort((occurrences[candidates], llr))[-1]]] = (
                True
            )
        else:
            break
        is_uncovered = ~np.isin(
            positive_docs, positive_docs[is_indicator[positive_features]]
        )
        positive_docs = positive_docs[is_uncovered]
        positive_features = positive_features[is_uncovered]

    is_neutral = hit_llr * positive_counts + miss_llr * negative_counts < 0
    return (
        is_positive[doc_indices]
        & is_indicator[features].any(axis=0)
        & ~is_neutral[features[0]]
    )
