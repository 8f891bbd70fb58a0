"""Author overlap is the same whether it is aggregated in one task or across many."""

import pytest

from phrasemill.reports import messages
from tests.compare import assert_same_rows
from tests.costs import measured


@pytest.mark.parametrize("task_links", [200, 500_000])
def test_links_are_shuffled_once_unless_author_pair_is_skewed(
    spark, text, monkeypatch, task_links
):
    monkeypatch.setattr(messages, "_TASK_LINKS", task_links, raising=False)
    # Synthetic posts: every author posts the same word twice; two do so at 20 different lengths.
    sizes = {f"author{n:02}": 20 if n < 2 else 1 for n in range(40)}
    rows = [
        (handle, "vote " * n)
        for handle, size in sizes.items()
        for n in range(1, size + 1)
    ]
    rows = [*reversed(rows), *rows, *((handle, handle) for handle in sizes)]
    posts = spark.createDataFrame(
        [(key, *row) for key, row in enumerate(rows)],
        "post_id long, handle string, text string",
    )
    report = messages.compute_author_overlap(posts, text)
    with measured(spark) as metrics:
        actual = report.toArrow()
    pairs = [(a, b, 2 * sizes[a], 2 * sizes[b]) for a in sizes for b in sizes if a < b]
    assert_same_rows(actual, [(a, b, n * m, n, m, 1.0) for a, b, n, m in pairs])
    assert metrics["rows"] <= sum(sizes[a] * sizes[b] for a, b, _, _ in pairs)
