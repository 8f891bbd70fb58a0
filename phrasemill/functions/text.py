"""Text preprocessing: tokenization, stop word removal and n-grams.

A *token* is a lowercased, whitespace-delimited string, a *term* is a token that is not a stop
word, and a *phrase* is an n-gram of terms. Results match Spark ML's ``Tokenizer``,
``StopWordsRemover`` and ``NGram``, except that null text returns null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    concat_ws,
    expr,
    greatest,
    lit,
    lower,
    regexp_replace,
    rtrim,
    size,
    split,
    transform,
    trim,
    when,
)

from phrasemill.functions.expressions import ColumnOrName, as_column, bind, sql_string

# Punctuation stripped from each type of text before tokenization.
REVIEW_PUNCTUATION = "!,?."
POST_PUNCTUATION = '!,?."'

# ASCII whitespace, as matched by ``\s`` in Spark. Excludes the non-breaking space.
WHITESPACE = " \t\n\x0b\f\r"

DEFAULT_NGRAM_SIZE = 3


def strip_punctuation(
    text: ColumnOrName, characters: str = REVIEW_PUNCTUATION
) -> Column:
    """Remove ``characters`` without inserting spaces, so ``days...never`` becomes ``daysnever``."""
    if not characters:
        return as_column(text)
    return regexp_replace(text, f"[{re.escape(characters)}]", "")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or whitespace-only."""
    return coalesce(~as_column(text).rlike(r"\S"), lit(True))


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase the text and split it on every whitespace character.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty string yields
    one empty token, while whitespace-only text yields none.
    """

    def split_on_whitespace(lowercased: Column) -> Column:
        tokens = split(rtrim(lowercased, lit(WHITESPACE)), r"\s")
        return when(lowercased.rlike(r"\A\s++\z"), array()).otherwise(tokens)

    return bind(lower(text), split_on_whitespace)


def remove_stop_words(
    tokens: ColumnOrName, stop_words: Iterable[str], *, already_lower: bool = False
) -> Column:
    """Remove stop words case-insensitively, preserving token order and duplicates."""
    stop_words_sql = ", ".join(
        map(sql_string, sorted({word.lower() for word in stop_words}))
    )
    if not stop_words_sql:
        return as_column(tokens)
    token_sql = "token" if already_lower else "lower(token)"
    # A SQL expression sends the list to the JVM in one call; ``isin`` needs several per word.
    predicate = expr(f"token -> {token_sql} NOT IN ({stop_words_sql})")
    return call_function("filter", as_column(tokens), predicate)


def ngrams(terms: ColumnOrName, n_words: int = DEFAULT_NGRAM_SIZE) -> Column:
    """Return space-joined n-grams of ``n_words`` terms, or an empty array if there are too few."""
    if n_words < 1:
        raise ValueError(f"A phrase needs at least one word, not {n_words}.")
    if n_words == 1:
        return as_column(terms)

    def build_ngrams(words: Column) -> Column:
        first_words = F.slice(words, 1, greatest(size(words) - (n_words - 1), lit(0)))
        return transform(
            first_words,
            lambda first, idx: concat_ws(
                " ", first, *(words[idx + i] for i in range(1, n_words))
            ),
        )

    return bind(terms, build_ngrams)


@dataclass(frozen=True)
class TextPreprocessor:
    """Text preprocessor configured with the punctuation and stop words to remove."""

    punctuation: str
    stop_words: tuple[str, ...]

    @classmethod
    def for_reviews(cls, stop_words: Iterable[str]) -> TextPreprocessor:
        """Create a preprocessor for reviews and product feedback that keeps quotation marks."""
        return cls(REVIEW_PUNCTUATION, tuple(stop_words))

    @classmethod
    def for_posts(cls, stop_words: Iterable[str]) -> TextPreprocessor:
        """Create a preprocessor for posts and post search queries."""
        return cls(POST_PUNCTUATION, tuple(stop_words))

    def clean(self, text: ColumnOrName) -> Column:
        """Strip the configured punctuation from the text."""
        return strip_punctuation(text, self.punctuation)

    def terms(self, text: ColumnOrName) -> Column:
        """Return the terms in order. Consecutive whitespace produces empty terms."""
        return remove_stop_words(
            tokenize(self.clean(text)), self.stop_words, already_lower=True
        )

    def words(self, text: ColumnOrName) -> Column:
        """Return the non-empty terms in order."""
        return array_remove(self.terms(text), "")

    def phrases(self, text: ColumnOrName, n_words: int = DEFAULT_NGRAM_SIZE) -> Column:
        """Return the n-grams in order. They can span removed stop words and sentence boundaries."""
        return ngrams(self.terms(text), n_words)
