"""Tests for CRF marginals against brute force, and for toxicity scoring on held-out documents."""

import random
from itertools import product

import numpy as np
import pytest

from phrasemill.llm import crf, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic insults invented for these tests.
INSULTS = ["grumpwit", "snarfle", "zonkbrain", "zonkface", "zonkhead", "zonkling"]


def make_synthetic_text(seed):
    words = generate_text(seed, 60).split()
    rng = random.Random(seed)
    for _ in range(2 * (seed % 5 == 0)):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def tagger(spark):
    train_rows = [(n, make_synthetic_text(n)) for n in range(500)] + [
        (None, "x"),
        (500, None),
        (0, make_synthetic_text(0)),
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(520)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (5, 1),
    ]
    return toxicity.fit_tagger(
        documents(spark, train_rows), labels(spark, label_rows), max_documents=400
    )


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_marginals_match_brute_force(length):
    scores = np.random.default_rng(length).normal(0, 2, length)
    is_first = np.arange(length) % 6 == 0
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    toxic_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_first
    weights = np.exp(tag_sequences @ scores + 1.5 * toxic_pairs.sum(axis=1))
    expected = (
        weights @ tag_sequences / weights.sum(),
        weights @ toxic_pairs / weights.sum(),
    )
    np.testing.assert_allclose(crf.forward_backward(scores, 1.5, is_first), expected)


def test_classifies_held_out_documents(spark, tagger):
    held_out_df = documents(
        spark, [(n, make_synthetic_text(n)) for n in range(1000, 1200)]
    )
    for row in toxicity.score_toxicity(held_out_df, tagger).collect():
        assert (row.score >= toxicity.THRESHOLD) == (row.doc_id % 5 == 0)


def test_span_offsets_locate_toxic_words_in_short_and_long_texts(spark, tagger):
    clean_text = "😀 İ " + generate_text(7, 150_000)
    texts = [clean_text, f"{clean_text} “SNARFLE” zonkhead!", "grumpwit", "snarfle"]
    rows = sorted(
        toxicity.score_toxicity(documents(spark, enumerate(texts)), tagger).collect()
    )
    assert rows[0].score < 0.1 < 0.9 < rows[1].score
    span_texts = [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(texts, rows)
    ]
    assert span_texts == [[], ["SNARFLE” zonkhead"], ["grumpwit"], ["snarfle"]]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, tagger):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    df = documents(
        spark,
        [*clean_rows, (50, make_synthetic_text(0)), (None, make_synthetic_text(0))],
    )
    scores = toxicity.score_toxicity(df, tagger).collect()
    assert len(scores) == len(clean_rows) + 2
    assert [row.score for row in scores if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    filtered_df = toxicity.drop_toxic(df, tagger)
    assert filtered_df.dtypes == df.dtypes
    assert bag(filtered_df.select("doc_id", "text")) == bag(clean_rows)


def test_word_occasionally_in_clean_texts_flags_document_only_when_repeated(spark):
    occurrences = [3 if n % 2 else n % 24 == 0 for n in range(600)]
    texts = [
        f"{generate_text(n, 200)} " + f"snarfle {generate_text(n, 3)} " * k
        for n, k in enumerate(occurrences)
    ]
    tagger = toxicity.fit_from_documents(texts[2:], [k > 1 for k in occurrences[2:]])
    single_use, repeated_use = sorted(
        toxicity.score_toxicity(
            documents(spark, enumerate(texts[:2])), tagger
        ).collect()
    )
    assert (
        single_use.spans and single_use.score < toxicity.THRESHOLD < repeated_use.score
    )


def test_tagger_learns_context_from_annotated_spans(spark):
    texts = [
        f"{prefix} {generate_text(n, 20)}"
        for n in range(40)
        for prefix in ("vile toad", "pond toad")
    ]
    tagger = toxicity.fit_from_spans(texts, [[(0, 9)], []] * 40)
    scores_df = toxicity.score_toxicity(
        documents(spark, enumerate(["a vile toad", "a toad"])), tagger
    )
    assert [
        [span[:2] for span in row.spans] for row in sorted(scores_df.collect())
    ] == [[(2, 11)], []]


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1)]])
def test_flags_nothing_when_labels_are_empty_or_single_class(spark, known):
    df = documents(spark, [(1, "some words")])
    tagger = toxicity.fit_tagger(df, labels(spark, known))
    assert toxicity.drop_toxic(df, tagger).count() == 1
    assert toxicity.score_toxicity(documents(spark, []), tagger).count() == 0
