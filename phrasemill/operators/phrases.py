"""Phrase (n-gram) operators: preprocessing stages, occurrences, counts and top-k rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    size,
)

from phrasemill.functions.text import (
    DEFAULT_NGRAM_SIZE,
    TextPreprocessor,
    ngrams,
    remove_stop_words,
    tokenize,
)
from phrasemill.operators.ranking import top_k


def with_text_stages(
    df: DataFrame,
    text_column: str,
    preprocessor: TextPreprocessor,
    n_words: int = DEFAULT_NGRAM_SIZE,
) -> DataFrame:
    """Add ``clean_text``, ``tokens``, ``terms`` and ``phrases``, each derived from the previous."""
    terms = remove_stop_words("tokens", preprocessor.stop_words, already_lower=True)
    return (
        df.withColumn("clean_text", preprocessor.clean(text_column))
        .withColumn("tokens", tokenize("clean_text"))
        .withColumn("terms", terms)
        .withColumn("phrases", ngrams("terms", n_words))
    )


def explode_phrases(
    df: DataFrame,
    terms: Column,
    keep_columns: Sequence[str] = (),
    n_words: int = DEFAULT_NGRAM_SIZE,
) -> DataFrame:
    """Return one row per phrase occurrence: ``keep_columns``, zero-based ``pos`` and ``phrase``.

    Exploding the positions first keeps the work in whole-stage codegen, which is about three times
    as fast as building each row's array of phrases.
    """
    words = col("_terms")
    first_words = F.slice(words, 1, greatest(size(words) - (n_words - 1), lit(0)))
    phrase = concat_ws(" ", *(words[col("pos") + offset] for offset in range(n_words)))
    return (
        df.select(*keep_columns, terms.alias("_terms"))
        .select("*", posexplode(first_words).alias("pos", "_first"))
        .select(*keep_columns, "pos", phrase.alias("phrase"))
    )


def explode_distinct_phrases(
    df: DataFrame,
    terms: Column,
    keep_columns: Sequence[str] = (),
    n_words: int = DEFAULT_NGRAM_SIZE,
) -> DataFrame:
    """Return one row per distinct ``phrase`` in each input row."""
    return df.select(
        *keep_columns, explode(array_distinct(ngrams(terms, n_words))).alias("phrase")
    )


def count_phrases(
    df: DataFrame,
    terms: Column,
    by: Sequence[str] = (),
    n_words: int = DEFAULT_NGRAM_SIZE,
) -> DataFrame:
    """Count the occurrences (``n``) of each phrase per ``by`` group in a single pass."""
    return (
        explode_phrases(df, terms, by, n_words)
        .groupBy(*by, "phrase")
        .agg(F.count("*").alias("n"))
    )


def top_k_phrases(
    counts: DataFrame, by: Sequence[str], k: int, count: str = "n"
) -> DataFrame:
    """Return each group's top ``k`` phrases ranked by count, breaking ties by code point order."""
    return top_k(counts, by, [desc(count), "phrase"], k)
