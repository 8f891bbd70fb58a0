"""Common interface for candidate pair generation."""

from __future__ import annotations

from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame

# Columns included in each of a vector's postings, in addition to its signature.
POSTING_COLUMNS = ("vector_id", "group")


class Search(Protocol):
    """A candidate search. If ``needs_term_order`` is set, terms must be sorted rarest first."""

    needs_term_order: ClassVar[bool]

    def candidates(
        self,
        vectors: DataFrame,
        min_cosine: float,
        blocking_key: Column,
        pair_filter: Column,
    ) -> DataFrame:
        """Return the distinct candidate pairs to score, with ``vector_id_a < vector_id_b``.

        Only vectors with the same ``blocking_key`` need to be compared. Every pair satisfies
        ``pair_filter``, a predicate on both vectors' posting columns, suffixed ``_a`` and ``_b``.
        """
