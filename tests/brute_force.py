"""Simple, unoptimized Python reference implementations for the tests to compare against."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

Vector = dict[Hashable, float]


@dataclass(frozen=True)
class ReferenceTables:
    """Reads the tables in a data directory without Spark."""

    folder: str

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def stop_words(self) -> set[str]:
        return {row["word"].lower() for row in self.rows("stop_words")}

    @cached_property
    def posts(self) -> dict[int, dict]:
        """Posts with non-null text, keyed by ID, with an added ``terms`` field."""
        with_text = (row for row in self.rows("posts") if row["text"] is not None)
        return {
            r["post_id"]: {**r, "terms": self.terms(r["text"], '!,?."')}
            for r in with_text
        }

    @cached_property
    def authored(self) -> dict[int, dict]:
        return {
            post_id: post
            for post_id, post in self.posts.items()
            if post["handle"] is not None
        }

    @cached_property
    def reviews(self) -> dict[int, dict]:
        """Deduplicated reviews with non-null text, keyed by ID, with an added ``terms`` field."""
        with_text = (row for row in self.rows("reviews") if row["review"] is not None)
        return {
            r["review_id"]: {**r, "terms": self.terms(r["review"], "!,?.")}
            for r in with_text
        }

    def terms(self, text: str, punctuation: str) -> list[str]:
        cleaned = "".join(char for char in text if char not in punctuation)
        tokens = re.split("[ \t\n\x0b\f\r]", cleaned.lower())
        while cleaned and tokens and not tokens[-1]:
            tokens.pop()
        return [token for token in tokens if token not in self.stop_words]


def phrases(terms: list[str], n_words: int = 3) -> list[str]:
    return [" ".join(terms[i : i + n_words]) for i in range(len(terms) - n_words + 1)]


@cache
def murmur3(term: str, seed: int = 42) -> int:
    """Return the unsigned 32-bit MurmurHash3 of the term's UTF-8 bytes."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    data, state = term.encode(), seed
    for offset in range(0, len(data), 4):
        block = int.from_bytes(data[offset : offset + 4], "little")
        state ^= rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 % 2**32
        if offset + 4 <= len(data):
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return state ^ state >> 16


def bucket_counts(terms: list[str]) -> Counter:
    return Counter(murmur3(term) % 2**18 for term in terms)


def tfidf(
    documents: Mapping, group_by: str | None = None, hashed: bool = False
) -> dict[int, Vector]:
    """Compute each document's TF-IDF weights, fitting the IDF per ``group_by`` value."""
    count_terms = bucket_counts if hashed else Counter
    term_freqs = {
        key: (row.get(group_by), count_terms(row["terms"]))
        for key, row in documents.items()
    }
    n_docs = Counter(group for group, _ in term_freqs.values())
    doc_freqs = Counter(
        (group, term) for group, counts in term_freqs.values() for term in counts
    )
    return {
        key: {
            t: n * math.log((n_docs[group] + 1) / (doc_freqs[group, t] + 1))
            for t, n in counts.items()
        }
        for key, (group, counts) in term_freqs.items()
    }


def normalize_vectors(vectors: Mapping[Hashable, Vector]) -> dict[Hashable, Vector]:
    norms = {key: math.hypot(*vector.values()) for key, vector in vectors.items()}
    return {
        key: {term: weight / norms[key] for term, weight in vector.items() if weight}
        for key, vector in vectors.items()
        if norms[key]
    }


def dot(left: Vector, right: Vector) -> float:
    return sum(weight * right.get(term, 0.0) for term, weight in left.items())


def all_cosines(
    vectors: Mapping[Hashable, Vector],
) -> Iterator[tuple[Hashable, list, np.ndarray]]:
    """Yield ``(key, all keys, cosine similarities)`` per nonzero vector; self-similarity is 0."""
    unit_vectors = normalize_vectors(vectors)
    keys = list(unit_vectors)
    inverted_index = defaultdict(list)
    for i, vector in enumerate(unit_vectors.values()):
        for term, weight in vector.items():
            inverted_index[term].append((i, weight))
    columns = {
        term: tuple(map(np.array, zip(*postings)))
        for term, postings in inverted_index.items()
    }
    for i, (key, vector) in enumerate(unit_vectors.items()):
        cosines = np.zeros(len(keys))
        for term, weight in vector.items():
            cosines[columns[term][0]] += weight * columns[term][1]
        cosines[i] = 0
        yield key, keys, cosines


def similar_pairs(
    vectors: Mapping[int, Vector], min_cosine: float = 0.75
) -> dict[tuple, float]:
    """Map each ``(smaller ID, larger ID)`` pair meeting the threshold to its cosine similarity."""
    return {
        (key, keys[i]): float(cosines[i])
        for key, keys, cosines in all_cosines(vectors)
        for i in np.flatnonzero(cosines >= min_cosine - 5e-10)
        if key < keys[i]
    }


def weights_after_feed(tables):
    """Compute TF-IDF weights for each post's latest version using the archive's per-author IDF."""
    archive = tables.authored.values()
    n_docs = Counter(post["handle"] for post in archive)
    doc_freqs = Counter(
        (post["handle"], term) for post in archive for term in set(post["terms"])
    )
    feed = sorted(
        tables.rows("post_feed"), key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    latest = {
        row["post_id"]: (row["handle"], row["text"])
        for row in tables.rows("posts") + feed
    }
    return {
        post_id: {
            term: n * math.log((n_docs[handle] + 1) / (doc_freqs[handle, term] + 1))
            for term, n in Counter(tables.terms(text, '!,?."')).items()
        }
        for post_id, (handle, text) in latest.items()
        if handle is not None and text is not None
    }


def pairs_after_feed(tables):
    archive_pairs = similar_pairs(tfidf(tables.authored, "handle"))
    current_pairs = similar_pairs(weights_after_feed(tables))
    return [
        (*pair, score, pair not in archive_pairs)
        for pair, score in current_pairs.items()
    ]


def clusters_after_feed(tables):
    weights = weights_after_feed(tables)
    clusters = {post_id: {post_id} for post_id in weights}
    for a, b in similar_pairs(weights):
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            clusters.update(dict.fromkeys(clusters[b], clusters[a]))
    return [
        (post_id, min(cluster), len(cluster)) for post_id, cluster in clusters.items()
    ]


class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with one row per vector."""

    def __init__(self, vectors: Mapping[Hashable, Vector]):
        self.keys = list(vectors)
        self.terms = list(
            dict.fromkeys(term for vector in vectors.values() for term in vector)
        )
        term_index = {term: i for i, term in enumerate(self.terms)}
        entries = [
            (i, term_index[t], w)
            for i, v in enumerate(vectors.values())
            for t, w in v.items()
        ]
        self._rows, self._columns, self._weights = map(np.array, zip(*entries))

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._weights * vector[self._columns], len(self.keys)
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._weights * vector[self._rows], len(self.terms)
        )

    def singular_values(self, k: int, n_iterations: int = 60) -> np.ndarray:
        """Compute the top ``k`` singular values using subspace iteration with oversampling."""
        basis = np.random.default_rng(0).standard_normal((len(self.keys), 4 * k))
        for _ in range(n_iterations):
            products = [self.times(self.transposed_times(column)) for column in basis.T]
            basis = np.linalg.qr(np.column_stack(products)).Q
        products = np.column_stack(
            [self.transposed_times(column) for column in basis.T]
        )
        return np.linalg.svd(products, compute_uv=False)[:k]


def roc_auc(scores: list[float], labels: list[bool]) -> float:
    scores, labels = np.array(scores), np.array(labels)
    negatives = np.sort(scores[~labels])
    n_below, n_at_or_below = (
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    )
    return float((n_below + n_at_or_below).mean() / 2 / len(negatives))
