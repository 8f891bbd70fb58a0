"""Tests for paragraph and substring deduplication against brute force."""

import random
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from phrasemill.llm.passages import DedupRules
from phrasemill.llm.substring_dedup import (
    remove_duplicate_spans,
    deduplicate_substrings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_text,
    replace_words,
    reference_components,
)


def paragraphs(text):
    """Yield the words of each long line, long block of short lines, and run of short blocks."""
    blocks = [[]]
    for words in map(str.split, text.split("\n")):
        if 0 < len(words) < 50:
            blocks[-1] += words
        else:
            blocks += [words, []]
    for is_long, run in groupby(blocks, lambda words: len(words) >= 50):
        yield from run if is_long else [sum(run, [])]


def wrap_text(text, words_per_line, line_end="\n"):
    words = text.split()
    return line_end.join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, len(words), words_per_line)
    )


def reference_dedup_words(texts):
    """Yield each text's words, dropping content that duplicates an earlier text.

    Duplicates are near-duplicate paragraphs and exactly repeated 50-word windows.
    """
    shingles = {}
    removed_positions = [set() for _ in texts]
    for doc_id, text in enumerate(texts):
        start = 0
        for words in paragraphs(text):
            if len(words) >= 50:
                shingles[doc_id, start, len(words)] = set(
                    zip(*(words[n:] for n in range(5)))
                )
            start += len(words)
    pairs = combinations(shingles.items(), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if len(x & y) / len(x | y) >= 0.8
    ]
    excluded_windows = set()
    for (doc_id, start, length), canonical in reference_components(
        shingles, similar_pairs
    ).items():
        if canonical[0] < doc_id:
            removed_positions[doc_id].update(range(start, start + length))
            excluded_windows.update(
                (doc_id, i) for i in range(start, start + length - 49)
            )
    first_doc_by_window = {}
    for doc_id, words in enumerate(map(str.split, texts)):
        for i in range(len(words) - 49):
            if (doc_id, i) not in excluded_windows:
                if (
                    first_doc_by_window.setdefault(tuple(words[i : i + 50]), doc_id)
                    < doc_id
                ):
                    removed_positions[doc_id].update(range(i, i + 50))
        yield [
            word for i, word in enumerate(words) if i not in removed_positions[doc_id]
        ]


@pytest.mark.parametrize("block_rows", [1024, 6])
def test_removed_spans_match_brute_force(spark, block_rows):
    rng, texts = random.Random(0), []
    for doc_id in range(150):
        variant = replace_words(
            generate_text(doc_id % 3, 100), *rng.sample(range(0, 100, 9), doc_id % 4)
        )
        passage = generate_text(10 + doc_id % 7, 47 + doc_id % 7).replace(
            " ", "\n", doc_id % 2
        )
        padded_passage = f"{generate_text(100 + doc_id, doc_id)} {passage} {generate_text(300 + doc_id, 70)}"
        texts.append(
            "\n".join(rng.sample([variant, padded_passage, "a common footer", ""], 4))
        )
    df = documents(spark, enumerate(texts))
    actual = sorted(
        remove_duplicate_spans(df, DedupRules(recall=0.999999), block_rows).collect()
    )
    assert [row.text.split() for row in actual] == list(reference_dedup_words(texts))
    for row, text in zip(actual, texts):
        assert row.removed_words == len(text.split()) - len(row.text.split())
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text


def test_removes_line_wrapped_near_duplicates(spark):
    # Each synthetic copy has an edit in every 50-word window, so exact matching cannot detect it.
    passage = generate_text(1, 196)
    copies = [
        replace_words(passage, *range(start, 196, 49)) for start in range(4, 49, 8)
    ]
    head = wrap_text(generate_text(2, 80), 9)
    tail = wrap_text(generate_text(3, 30), 9)
    line = generate_text(4, 60)
    expected_by_input = {
        wrap_text(passage, 10): wrap_text(passage, 10),
        wrap_text(copies[0], 10): "",
        wrap_text(copies[1], 13, "\r\n"): "",
        wrap_text(copies[2], 20, "\n\n"): "",
        copies[3]: "",
        f"{head}\n \n{wrap_text(copies[4], 9)}\n\n{tail}": f"{head}\n \n{tail}",
        f"{line}\n{wrap_text(copies[5], 1)}": line,
    }
    actual = sorted(
        remove_duplicate_spans(documents(spark, enumerate(expected_by_input))).collect()
    )
    assert [row.text for row in actual] == list(expected_by_input.values())
    assert [row.text.split() for row in actual] == list(
        reference_dedup_words(list(expected_by_input))
    )


def test_handles_edge_case_rows_and_whitespace_around_removed_spans(spark):
    shared_text = generate_text(1, 98)
    single_doc_text = generate_text(2, 60)
    long_text = generate_text(3, 120_000)
    unchanged_rows = [
        *enumerate(2 * EDGE_CASE_TEXTS),
        (30, shared_text),
        (30, shared_text),
        (None, shared_text),
    ]
    unchanged_rows += [
        (31, f"{single_doc_text}\n{single_doc_text}"),
        (32, long_text),
        (41, "same id, other text"),
    ]
    head = generate_text(4, 40)
    tail = generate_text(5, 40)
    other_text = generate_text(6, 40)
    expected_by_input = {
        (40, f"😀 head\n{replace_words(shared_text, 49)}\ntail"): "😀 head\ntail",
        (41, f"{head} {shared_text}\ntail"): f"{head}\ntail",
        (42, f" {shared_text}  {tail} "): f"{tail} ",
        (43, f"{other_text} {long_text[-700:]}\n"): other_text,
    }
    rows = [
        *unchanged_rows,
        *expected_by_input,
        *expected_by_input,
        (44, shared_text),
        (45, long_text),
    ]
    df = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    result_df = deduplicate_substrings(df)
    assert result_df.dtypes == df.dtypes
    expected = [
        *unchanged_rows,
        *2 * [(doc_id, text) for (doc_id, _), text in expected_by_input.items()],
    ]
    assert bag(result_df.select("doc_id", "text", "n_chars")) == bag(
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert sorted(remove_duplicate_spans(documents(spark, rows)).collect()) == [
        (*row, 0, []) for row in rows
    ]
