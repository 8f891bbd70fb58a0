"""Tests for column functions: worked examples and parity with Spark ML transformers."""

import math
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import concat, create_map, lit, repeat

from phrasemill.functions import measures
from phrasemill.functions.text import (
    POST_PUNCTUATION,
    TextPreprocessor,
    is_blank,
    ngrams,
    remove_stop_words,
    normalize_whitespace,
    strip_punctuation,
    tokenize,
)
from phrasemill.functions.vectors import (
    bag_of_words,
    dot,
    elementwise_products,
    sparse_vector,
    unpack_vector,
)
from phrasemill.operators.phrases import explode_phrases
from tests.compare import assert_same_rows
from tests.odd_tables import INT_MAX, STOP_WORDS

TEXT_FRAGMENTS = st.sampled_from(
    [*' \t\n\x0b\f\r ."', "  ", "İ", "ΟΔΟΣ", "The", *STOP_WORDS]
)
TEXTS = st.lists(
    TEXT_FRAGMENTS | st.text("abcXYZéÉ好👍", min_size=1, max_size=3), max_size=12
).map("".join)


@pytest.fixture
def apply(spark):
    """Evaluate an expression over the column ``x`` for each of the values."""

    def evaluate(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_tokenize(apply):
    expected = {
        "A  b": ["a", "", "b"],
        " a b": ["", "a", "b"],
        "a b  ": ["a", "b"],
        "a\r\nb": ["a", "", "b"],
        "a\x0bb": ["a", "b"],
        "a\xa0b": ["a\xa0b"],
        "": [""],
        " \t": [],
        None: None,
    }
    assert apply(tokenize("x"), expected) == list(expected.values())


def test_punctuation_is_deleted_not_replaced(apply):
    quoted = ['"days...never", #ok: it\'s?!']
    assert apply(strip_punctuation("x"), quoted) == ['"daysnever" #ok: it\'s']
    assert apply(strip_punctuation("x", POST_PUNCTUATION), quoted) == [
        "daysnever #ok: it's"
    ]
    assert apply(strip_punctuation("x", ""), quoted) == quoted
    assert apply(strip_punctuation("x", "^a-c]\\&&["), ["abc^-]\\&[d"]) == ["bd"]


def test_normalize_whitespace_and_is_blank(apply):
    texts = [" a \t\r\n b\xa0 ", "\x0b\x0c", "\xa0", None]
    assert apply(normalize_whitespace("x"), texts) == ["a b\xa0", "", "\xa0", None]
    assert apply(is_blank("x"), texts) == [False, True, False, True]


def test_remove_stop_words_ignores_case_and_keeps_duplicate_terms(apply):
    tokens = [
        ["The", "cat", "very", "Cat", "cat", "DON'T", "", "back\\slash", "${user}"]
    ]
    assert apply(remove_stop_words("x", STOP_WORDS), tokens, "array<string>") == [
        ["cat", "Cat", "cat", ""]
    ]
    assert apply(remove_stop_words("x", []), tokens, "array<string>") == tokens


def test_phrases_span_removed_stop_words_and_keep_empty_terms(apply):
    expected = {
        "Not worth the money spent": ["worth money spent"],
        "Broke  of two days...never": ["broke  two", " two daysnever"],
        "Love it": [],
        "": [],
        None: None,
    }
    phrases = TextPreprocessor.for_reviews(STOP_WORDS).phrases("x")
    assert apply(phrases, expected) == list(expected.values())


def test_ngrams_rejects_zero_length():
    with pytest.raises(ValueError, match="at least one word"):
        ngrams("x", 0)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=30, max_size=30), n_words=st.integers(1, 4))
def test_preprocessing_stages_match_spark_ml(spark, texts, n_words):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, x string")
    stages = [
        Tokenizer(inputCol="x", outputCol="tokens"),
        StopWordsRemover(
            inputCol="tokens", outputCol="terms", stopWords=list(STOP_WORDS)
        ),
        NGram(inputCol="terms", outputCol="phrases", n=n_words),
    ]
    expected = Pipeline(stages=stages).fit(df).transform(df).collect()
    terms = remove_stop_words(tokenize("x"), STOP_WORDS)
    assert_same_rows(
        df.select("*", tokenize("x"), terms, ngrams(terms, n_words)), expected
    )
    expected_exploded = [
        (row.id, *entry) for row in expected for entry in enumerate(row.phrases)
    ]
    assert_same_rows(explode_phrases(df, terms, ["id"], n_words), expected_exploded)


def test_very_long_text_is_not_truncated(spark, text):
    long_text = spark.range(1).select(
        repeat(concat(lit("a b "), "id", lit(" ")), 100_000)
    )
    long_text = long_text.toDF("x")
    assert (
        explode_phrases(long_text, text.terms("x")).where("phrase <> ''").count()
        == 299_998
    )
    [bag] = long_text.select(bag_of_words(text.phrases("x"))).first()
    assert dict(bag) == {"0 a b": 99_999, "a b 0": 100_000, "b 0 a": 99_999}


def test_rating_labels_and_validity(apply):
    ratings = [4.0, 3.5, 10.0, 0.0, math.nan, None]
    labels = apply(measures.is_positive("x"), ratings, "double")
    assert labels == [True, False, True, False, False, None]
    valid_flags = apply(measures.is_valid_rating("x"), ratings, "double")
    assert valid_flags == [True, True, False, False, False, None]
    assert apply(measures.is_positive("x", threshold=3), [2, 3], "int") == [False, True]


def test_is_original_accepts_string_or_boolean_flag(apply):
    flags = ["False", "false", "0", None]
    assert apply(measures.is_original("x"), flags) == [True, False, False, None]
    assert apply(measures.is_original("x"), [False, True], "boolean") == [True, False]


def test_popularity_does_not_overflow(apply):
    assert apply(measures.popularity("x", "x"), [INT_MAX, None], "int") == [
        2 * INT_MAX,
        None,
    ]


def test_week_start_of_post_timestamps(apply):
    expected = {
        "2024-01-01T00:00:00": date(2024, 1, 1),
        "2023-12-31T23:59:59": date(2023, 12, 25),
        "2024-02-29T10:00:00": date(2024, 2, 26),
        "1969-12-28T23:00:00": date(1969, 12, 22),
        "2023-02-29T10:00:00": None,
        "2024-01-01T10:00:60": None,
        "2024-01-01T10:00:00Z": None,
        " 2024-01-01T10:00:00": None,
    }
    week = measures.week_start(measures.parse_post_timestamp("x"))
    assert apply(week, expected) == list(expected.values())


def test_bag_of_words_returns_sorted_term_counts(apply):
    term_lists = [["b", "a", "b", "", "b", ""], ["a"], []]
    bags = apply(bag_of_words("x"), [*term_lists, None], "array<string>")
    assert bags == [*(sorted(Counter(terms).items()) for terms in term_lists), None]


def test_dot_and_elementwise_products(apply):
    other = create_map(lit("a"), lit(2.0), lit("b"), lit(3.0))
    weights = [{"c": 9.0, "b": 1.0, "a": 0.5}, {"c": 1.0}, None]
    assert apply(dot("x", other), weights, "map<string,double>") == [4.0, 0.0, None]
    products = apply(elementwise_products("x", other), weights, "map<string,double>")
    assert products == [{"a": 1, "b": 3}, {}, None]


def test_vectors_round_trip_through_spark_ml_exactly(spark):
    values = [math.pi, 0.0, 1e-300]
    sparse_df = spark.range(1).select(
        sparse_vector(9, lit([1, 4, 8]), lit(values)).alias("v")
    )
    assert sparse_df.first().v == Vectors.sparse(9, [1, 4, 8], values)
    assert tuple(sparse_df.select(*unpack_vector("v")).first()) == ([1, 4, 8], values)
    dense_df = spark.createDataFrame([(Vectors.dense(values),)], ["v"])
    assert tuple(dense_df.select(*unpack_vector("v")).first()) == ([0, 1, 2], values)
