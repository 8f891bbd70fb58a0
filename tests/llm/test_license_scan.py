"""Tests that license scanning finds templates in synthetic documents without Python UDFs."""

import re
from itertools import product

import pytest

from phrasemill.llm.license_scan import scan_licenses
from phrasemill.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_text,
    replace_words,
)


def licenses(spark, texts, **options):
    rows = scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    return [row.licenses for row in sorted(rows)]


def test_detects_each_template_at_any_offset_without_matching_similar_licenses(spark):
    cases = [
        (template, offset) for template in TEMPLATES for offset in (0, 1, 2, 3, 45)
    ]
    texts = [
        f"{generate_text(1, offset)} {template.text.upper()}\n{generate_text(2, 9)}"
        for template, offset in cases
    ]
    assert licenses(spark, texts) == [[template.license] for template, _ in cases]


def test_adjacent_similar_licenses_get_separate_spans(spark):
    text_by_license = {template.license: template.text for template in TEMPLATES}
    cases = [
        *product(["BSD-2-Clause", "BSD-3-Clause"], repeat=2),
        *product(["BSD-2-Clause", "BSD-3-Clause"], repeat=3),
        *product(["GPL-2.0", "GPL-3.0", "LGPL-2.1"], repeat=2),
        *product(["CC-BY-4.0", "CC-BY-NC-SA-3.0"], repeat=2),
    ]
    texts, expected = [], []
    for names, gap in product(cases, (0, 1, 7, 40, 300)):
        words, matches = [], []
        for name in names:
            words += generate_text(1, gap).split()
            license_words = re.findall(r"[^\W_]+", text_by_license[name])
            matches.append((name, 1.0, len(words), len(words) + len(license_words) - 1))
            words += license_words
        texts.append(" ".join(words))
        expected.append((sorted(set(names)), sorted(matches)))
    actual = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [(row.licenses, row.matches) for row in actual] == expected


def test_template_with_swapped_halves_matches_once(spark):
    head = generate_text(5, 31)
    tail = generate_text(6, 31)
    templates = [LicenseTemplate("own", "own", f"{head} {tail}")]
    result_df = scan_licenses(documents(spark, [(1, f"{tail} {head}")]), templates)
    assert result_df.first().matches == [("own", 58 / 60, 0, 61)]


def test_containment_threshold_matches_brute_force(spark):
    license_text = generate_text(5, 62)
    texts = [
        replace_words(license_text, *range(start, 62, step))
        for start in range(8)
        for step in range(9, 19)
    ]

    def get_shingles(text):
        return set(zip(text.split(), text.split()[1:], text.split()[2:]))

    containments = [
        len(get_shingles(text) & get_shingles(license_text)) / 60 for text in texts
    ]
    assert min(containments) < 0.8 < max(containments) and 0.8 in containments
    # Pad the windows with words from another template, the worst case for candidate retrieval.
    templates = [
        LicenseTemplate("own", "own", license_text),
        LicenseTemplate("other", "other", generate_text(6, 900)),
    ]
    padded = [
        f"{generate_text(6, 100 + n)} {text} {generate_text(6, 100)}"
        for n, text in enumerate(texts)
    ]
    assert licenses(spark, padded, templates=templates) == [
        ["own"] * (score >= 0.8) for score in containments
    ]


def test_handles_edge_case_rows_and_reports_match_offsets(spark):
    long_text = f"All rights\nreserved! {generate_text(3, 100_000)} (under the MIT license) all rights reserved"
    unmatched_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (20, "all the rights were reserved; MIT license"),
    ]
    result_df = scan_licenses(
        documents(
            spark,
            [*unmatched_rows, (30, long_text), (30, long_text), (None, long_text)],
        )
    )
    matches = (
        ("LicenseRef-All-Rights-Reserved", 1.0, 0, 2),
        ("LicenseRef-All-Rights-Reserved", 1.0, 100_007, 100_009),
        ("MIT", 1.0, 100_003, 100_006),
    )
    expected = [(doc_id, ()) for doc_id, _ in unmatched_rows] + [
        (n, matches) for n in (30, 30, None)
    ]
    assert bag((row.doc_id, tuple(row.matches)) for row in result_df.collect()) == bag(
        expected
    )


def test_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    scan_licenses(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert licenses(spark, []) == []
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses(spark, ["MIT"], templates=[LicenseTemplate("MIT", "MIT", "MIT")])
