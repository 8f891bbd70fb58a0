"""Tests that author attribution resolves near ties without scanning every author's votes."""

from phrasemill.models.attribution import AuthorModel
from tests.compare import assert_same_rows


def test_resolves_near_tie_in_first_iteration(spark, text, monkeypatch):
    votes = [("rare", "x", 1.0), ("rare", "y", 1.0), ("common", "y", 0.001)]
    votes += [("common", f"other{i}", 0.01) for i in range(600)]
    model = AuthorModel(
        text, spark.createDataFrame(votes, ["term", "handle", "vote"]), "busiest"
    )
    calls = []
    original_standings = AuthorModel._standings
    monkeypatch.setattr(
        AuthorModel,
        "_standings",
        lambda *args: calls.append(1) or original_standings(*args),
    )
    posts_df = spark.createDataFrame(
        enumerate(["rare common", "rare", "new"]), ["post_id", "text"]
    )
    assert_same_rows(
        model.predict(posts_df).drop("text"), [(0, "y"), (1, "x"), (2, "busiest")]
    )
    assert len(calls) == 1
