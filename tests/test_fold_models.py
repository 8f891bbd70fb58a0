"""Cross-validation joins only the phrases that can affect an out-of-fold score."""

from phrasemill.models.naive_bayes import _fit_fold_models


def test_fold_models_exclude_phrases_seen_in_only_one_fold(spark):
    rows = [
        (1, "shared", 0, True),
        (1, "shared", 1, False),
        *[(1, "alone", 2, True)] * 2,
    ]
    phrases_df = spark.createDataFrame(
        rows, ["n_words", "phrase", "fold", "is_positive"]
    )
    assert [row.phrase for row in _fit_fold_models(phrases_df, 3).collect()] == [
        "shared"
    ]
