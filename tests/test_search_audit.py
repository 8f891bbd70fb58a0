"""A recall audit computes vectors once and reuses them across searches."""

from phrasemill.reports import search_quality
from phrasemill.similarity import Corpus
from tests.compare import assert_same_rows


def test_recall_by_author_vectorizes_posts_once(spark, text, monkeypatch):
    calls, original_vectors = [], Corpus.vectors
    monkeypatch.setattr(
        Corpus,
        "vectors",
        lambda *args, **kwargs: calls.append(1) or original_vectors(*args, **kwargs),
    )
    posts = spark.range(12).selectExpr(
        "id AS post_id", "string(id % 2) AS handle", "concat('word', id % 3) AS text"
    )
    expected = [
        (handle, same, n, n, 1.0)
        for handle in "01"
        for same, n in ((True, 3), (False, 12))
    ]
    assert_same_rows(search_quality.measure_recall_by_author(posts, text), expected)
    assert len(calls) == 1
