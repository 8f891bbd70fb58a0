"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each block's log-odds of being content set its source or sink capacity. They are the sum of a
logistic regression score for the text and a layout score from the surrounding markup. Smoothness
edges connect each block to the next few, weighted by proximity in the element tree, so a short
line inside an article is kept and a long one among menus is dropped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from phrasemill.llm import logistic
from phrasemill.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    Landmark,
    read_blocks,
)
from phrasemill.llm.min_cut import solve_min_cut
from phrasemill.llm.tasks import Columns, map_batches, text_or_empty

MAX_TRAINING_PAGES = 500

# Classifier weights before training, in the feature order of ``_extract_text_features``.
PRIOR_WEIGHTS = (-2.0, 0.45, -3.0, 0.5, 0.5, 1.0)

# Effective size of the whole sample, kept small because blocks from one site are highly correlated.
_SAMPLE_WEIGHT = 20

# The text score is clipped so it can override a layout heuristic, but not explicit markup.
_MAX_TEXT_LOG_ODDS = 3.0
_IN_BOILERPLATE_LOG_ODDS = -20.0
_IN_ARTICLE_LOG_ODDS = 4.5
_OUTSIDE_ARTICLE_LOG_ODDS = -6.0
_IN_DENSEST_LOG_ODDS = 2.0
_OUTSIDE_DENSEST_LOG_ODDS = -2.0

_DENSEST_TEXT_FRACTION = 0.75
_BODY_TEXT_LENGTH = 200

_SMOOTHNESS_WEIGHT = 2.0
_NEIGHBOURS = 2
_MAX_TREE_DISTANCE = 5
_LOG_ODDS_SCALE = 100

# Tags that structure text within an article and cannot serve as the content container.
_TEXT_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)


def fit_block_classifier(
    pages_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> tuple[float, ...]:
    """Fit the content/boilerplate classifier using HTML landmarks as weak labels.

    Samples at most ``max_pages`` pages by hash. Only counts of the few possible feature
    combinations are collected to the driver. Returns ``PRIOR_WEIGHTS`` if the sample has no
    labelled blocks.
    """
    page_hash = xxhash64("page_id", "url", "html")
    downsampled_df = pages_df.where(
        page_hash % max(pages_df.count() // (2 * max_pages), 1) == 0
    )
    sample_df = downsampled_df.orderBy(page_hash).limit(max_pages)
    blocks_df = map_batches(
        sample_df.select(text_or_empty("html")),
        _build_training_examples,
        "x array<double>, y boolean",
    )
    examples = sorted(blocks_df.groupBy("x", "y").count().collect())
    if not examples:
        return PRIOR_WEIGHTS
    features, labels, counts = map(np.array, zip(*examples))
    return logistic.fit(
        features, labels, _SAMPLE_WEIGHT * counts / counts.sum(), PRIOR_WEIGHTS
    )


def extract_main_text(
    pages_df: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace is collapsed, and content blocks are joined with a
    single space in document order. No shuffle is required.

    Null or empty HTML, or a page with no content, produces an empty string. Malformed HTML is
    parsed on a best-effort basis. Ties are classified as boilerplate. Null ids, null URLs and
    duplicate rows pass through. Other columns are ignored, and empty input produces empty output.
    """
    input_df = pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        text_or_empty("html"),
    )
    return map_batches(
        input_df,
        partial(_extract_batch, weights),
        "page_id long, url string, text string",
    )


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the text of a page's content blocks, joined with spaces."""
    blocks, elements = read_blocks(html)
    block_scores = []
    for block, layout_log_odds in zip(
        blocks, _compute_layout_log_odds(blocks, elements)
    ):
        text_log_odds = math.sumprod(weights, _extract_text_features(block))
        log_odds = layout_log_odds + max(
            -_MAX_TEXT_LOG_ODDS, min(text_log_odds, _MAX_TEXT_LOG_ODDS)
        )
        block_scores.append(round(_LOG_ODDS_SCALE * log_odds))
    is_content = solve_min_cut(block_scores, _build_smoothness_edges(blocks))
    return " ".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _extract_batch(weights: Sequence[float], batch: pa.RecordBatch) -> Columns:
    texts = [extract_page_text(html, weights) for html in batch["html"].to_pylist()]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    examples = [
        (_extract_text_features(block), log_odds == _IN_ARTICLE_LOG_ODDS)
        for blocks, elements in map(read_blocks, batch["html"].to_pylist())
        for block, log_odds in zip(blocks, _compute_layout_log_odds(blocks, elements))
        if log_odds in (_IN_ARTICLE_LOG_ODDS, _IN_BOILERPLATE_LOG_ODDS)
    ]
    return {
        "x": [features for features, _ in examples],
        "y": [label for _, label in examples],
    }


def _extract_text_features(block: Block) -> tuple[float, ...]:
    """Return intercept, log2 length, link density, and sentence-end, paragraph and heading flags."""
    return (
        1.0,
        float(len(block.text).bit_length() - 1),
        round(block.link_share, 1),
        float(block.text[-1] in ".!?…。"),
        float(block.box.tag in ("p", "pre", "blockquote")),
        float(block.box.tag in HEADING_TAGS),
    )


def _compute_layout_log_odds(
    blocks: list[Block], elements: list[Element]
) -> list[float]:
    """Compute each block's layout log-odds from landmarks, falling back to text density."""
    landmarks = _resolve_landmarks(blocks, elements)
    candidates = [
        block for block in blocks if landmarks[block.box] < Landmark.NAMED_FURNITURE
    ]
    prose_lengths = Counter()
    for block in candidates:
        prose_lengths[landmarks[block.box]] += _prose_length(block)

    # Teasers can also be marked up as articles, so a landmark must cover over 20% of the prose.
    priority = (Landmark.ARTICLE, Landmark.NAMED_ARTICLE, Landmark.MAIN)
    content_landmark = next(
        (kind for kind in priority if 5 * prose_lengths[kind] > prose_lengths.total()),
        None,
    )
    densest_subtree = _find_densest_subtree(candidates, elements)
    headline = next((block for block in candidates if block.box.tag == "h1"), None)

    def score_block(block: Block) -> float:
        landmark = landmarks[block.box]
        if landmark >= Landmark.NAMED_FURNITURE:
            return _IN_BOILERPLATE_LOG_ODDS
        if (
            block is headline
            and landmark != content_landmark
            and block.link_share < 0.5
        ):
            return 0.0 if content_landmark == Landmark.ARTICLE else _IN_DENSEST_LOG_ODDS
        if content_landmark is None or landmark == content_landmark == Landmark.MAIN:
            outside_log_odds = 0.0 if content_landmark else _OUTSIDE_DENSEST_LOG_ODDS
            return (
                _IN_DENSEST_LOG_ODDS
                if block.box in densest_subtree
                else outside_log_odds
            )
        return (
            _IN_ARTICLE_LOG_ODDS
            if landmark == content_landmark
            else _OUTSIDE_ARTICLE_LOG_ODDS
        )

    return [score_block(block) for block in blocks]


def _find_densest_subtree(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the deepest container holding most of the body text, along with its descendants."""
    weights = Counter()
    for block in blocks:
        weights[block.box] += _prose_length(block) * min(
            len(block.text), _BODY_TEXT_LENGTH
        )
    for element in reversed(elements[1:]):
        weights[element.parent.box] += weights[element]
    min_weight = _DENSEST_TEXT_FRACTION * weights[elements[0]]
    containers = [
        element
        for element in elements
        if weights[element] >= min_weight and element.tag not in _TEXT_TAGS
    ]
    subtree = {containers[-1]}
    for element in elements[1:]:
        if element.parent.box in subtree:
            subtree.add(element)
    return subtree


def _resolve_landmarks(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, Landmark]:
    """Return each element's effective landmark. Boilerplate landmarks propagate to descendants."""
    prose_lengths = Counter()
    headline_ancestors = set()
    for block in blocks:
        prose_lengths[block.box] += _prose_length(block)
    for element in reversed(elements[1:]):
        prose_lengths[element.parent.box] += prose_lengths[element]
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent.box)

    root = elements[0]
    landmarks = {root: Landmark.NONE}
    content_landmarks = {root: Landmark.NONE}
    for element in elements[1:]:
        landmark = element.landmark
        inherited = landmarks[element.parent.box]
        # A form or an element with a layout class may wrap the whole page, including the article.
        wraps_page = (
            element in headline_ancestors
            and 2 * prose_lengths[element] > prose_lengths[root]
        )
        if landmark == Landmark.NAMED_FURNITURE and wraps_page:
            landmark = Landmark.NONE
        landmarks[element] = (
            max(landmark, inherited)
            if inherited >= Landmark.ARTICLE
            else landmark or inherited
        )
        is_boilerplate = landmarks[element] >= Landmark.NAMED_FURNITURE
        content_landmarks[element] = (
            content_landmarks[element.parent.box]
            if is_boilerplate
            else landmarks[element]
        )
        if element.tag == "h1" and content_landmarks[element] == Landmark.ARTICLE:
            landmarks[element] = Landmark.ARTICLE
    return landmarks


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    for offset in range(1, _NEIGHBOURS + 1):
        for index, (block, neighbour) in enumerate(zip(blocks, blocks[offset:])):
            distance = _tree_distance(block.box, neighbour.box)
            if offset == 1 or distance < _MAX_TREE_DISTANCE:
                proximity = 0.4 ** max(distance - 2, 0) / offset
                yield index, index + offset, round(
                    _LOG_ODDS_SCALE * _SMOOTHNESS_WEIGHT * proximity
                )


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent.box, b) if a.depth >= b.depth else (a, b.parent.box)
        distance += 1
    return distance
