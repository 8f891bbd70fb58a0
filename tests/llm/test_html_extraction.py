"""Tests for main-text extraction on synthetic pages, and for min-cut against brute force."""

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from phrasemill.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from phrasemill.llm.min_cut import solve_min_cut
from tests.llm.corpus import bag, generate_text, with_clashing_columns

FIRST = f"{generate_text(1, 60)}."
LAST = f"{generate_text(2, 45)}."
OTHER = f"{generate_text(3, 30)}."
BODY = f"<h1>The title</h1><p>{FIRST}</p><h2 id=related>Yes</h2><p>Short<p>{LAST}</p>"
ARTICLE = f"The title {FIRST} Yes Short {LAST}"
LINKS = "<ul>" + "<li><a href=/x>Some other page</a>" * 6 + "</ul>"

LAYOUTS = {
    "landmarks": f"<header>{OTHER}</header><nav>{LINKS}</nav><div>{OTHER}</div>"
    f"<article>{BODY}</article><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
    "class names": f"<div id=cookieNotice><p>{OTHER}</p></div><div class='post-body'>{BODY}</div>"
    f"<div class='sidebar'><p>{OTHER}</p></div>",
    "no names": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{LINKS}</div></div><div>© Site",
    "only divisions": f"<div>{LINKS}</div><div><div>The title</div><div>{FIRST}</div><div>Yes</div>"
    f"<div>Short</div><div>{LAST}</div></div><div><div>All prices include tax.</div></div>",
    "sections": f"<div>{LINKS}</div><div><section><h1>The title</h1><p>{FIRST}</section>"
    f"<section><h2>Yes</h2><ul><li>Short</ul><p>{LAST}</section></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Home</a> | Imprint</table>",
    "long comments": f"<main><article>{BODY}</article><section id=comments>"
    + f"<article><p>{OTHER}</p></article>" * 30,
    "furniture inside": f"<article>{BODY}<div class=ad>{OTHER}</div><form><p>{OTHER}</form>"
    f"<p hidden>{OTHER}</p><span class=share-links>Share</span></article>",
    "wrappers": f"<body class=sidebar><form><div class='sidebar-left'><nav>{LINKS}</nav>"
    f"<article class='tag-social'>{BODY}</article></div></form>",
    "header in the article": "<article><header><h1>The title</h1><p>By someone</p></header>"
    f"{BODY.partition('</h1>')[2]}</article>",
    "teaser": f"<div>{BODY}</div><div><article><a href=/>Read on</a> here</article></div>",
    "scripts": f"<head><title>{OTHER}</title><style>p{{}}</style><script>x='</p>'</script></head>"
    f"<main><!-- <p>{OTHER}</p> --><![if x]><![ bad]>{BODY}<noscript><p>{OTHER}</noscript></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_handles_entities_whitespace_and_inline_markup():
    html = "<article><p> Fish &amp;\n chips&#33; <b>un</i>closed<br>&lt;p&gt; <a>li</a>nk<p>é"
    assert extract_page_text(html) == "Fish & chips! unclosed <p> link é"


def test_classifies_ambiguous_block_by_its_neighbours():
    link = "<p><a href=/>The full report</a></p>"
    between_paragraphs = f"<div><p>{FIRST}</p>{link}<p>{LAST}</p></div>"
    assert extract_page_text(between_paragraphs) == f"{FIRST} The full report {LAST}"
    assert (
        extract_page_text(f"<div><p>{FIRST}</p></div><div>{LINKS}{link}</div>") == FIRST
    )


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9))),
)
def test_min_cut_finds_minimum_cost_labelling(unary_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(unary_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(solve_min_cut(unary_scores, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_fitted_classifier_handles_edge_case_pages(spark):
    text_by_html = {
        None: "",
        "": "",
        "<<<>": "<<<>",
        "</p></div><p": "",
        f"<nav>{LINKS}": "",
        FIRST: FIRST,
    }
    text_by_html |= dict.fromkeys(LAYOUTS.values(), ARTICLE)
    text_by_html["<div>" * 20_000 + f"<p>{FIRST}"] = FIRST
    text_by_html["<article>" + f"<p>{LAST}</p><div class=ad>Buy</div>" * 8000] = (
        " ".join([LAST] * 8000)
    )
    rows = [(n, f"url{n}", html) for n, html in enumerate(text_by_html)] + 2 * [
        (None, None, FIRST)
    ]
    weights = fit_block_classifier(pages(spark, rows))
    assert weights != PRIOR_WEIGHTS
    result_df = extract_main_text(pages(spark, rows), weights)
    assert bag(result_df) == bag(
        (page_id, url, text_by_html[html]) for page_id, url, html in rows
    )


def test_handles_empty_input(spark):
    assert fit_block_classifier(pages(spark, [])) == PRIOR_WEIGHTS
    assert extract_main_text(pages(spark, [])).count() == 0
