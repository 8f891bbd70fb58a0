"""Exact and approximate cosine similarity joins over sparse vectors.

A join has four steps:

1. ``corpus``: identical documents are deduplicated into one vector, so they are never compared.
2. ``prefixes``, ``sampling`` or ``signatures``: candidate pairs are generated, then pruned using
   the bounds from ``suffixes`` or ``outlines``.
3. ``join``: each candidate pair is verified with its exact cosine, so there are no false positives.
4. ``Matches``: reports aggregate the linked vectors, or expand them to document pairs.
"""

from phrasemill.similarity.corpus import Corpus
from phrasemill.similarity.join import MIN_COSINE, Matches, Scope, find_similar
from phrasemill.similarity.prefixes import ExactSearch
from phrasemill.similarity.search import Search

__all__ = [
    "MIN_COSINE",
    "Corpus",
    "ExactSearch",
    "Matches",
    "Scope",
    "Search",
    "find_similar",
]
