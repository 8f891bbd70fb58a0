"""Tests for trained models: held-out accuracy, and optima checked against brute force."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from phrasemill.jobs.training import train_attribution, train_sentiment
from phrasemill.models.attribution import AuthorModel
from phrasemill.models.evaluation import compute_binary_metrics, fold, assign_test_split
from phrasemill.models.naive_bayes import score_out_of_fold
from phrasemill.models.term_weights import fit_term_weights
from phrasemill.models.topics import fit_topics
from phrasemill.reports.review_phrases import labelled_texts
from phrasemill.sources.tables import DataFolder
from tests.brute_force import SparseMatrix, dot, phrases, roc_auc
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def planted_posts(spark):
    """Posts on three topics with disjoint vocabularies; ``x1`` and ``x2`` write on topic ``x``."""
    rng = random.Random(0)
    rows = []
    for post_id in range(600):
        topic = "abc"[post_id % 3]
        words = [f"{topic}{word_id}" for word_id in rng.sample(range(15), 8)]
        rows.append((post_id, f"{topic}{post_id % 2 + 1}", " ".join(words)))
    return spark.createDataFrame(rows, "post_id long, handle string, text string")


def get_labelled_reviews(tables):
    return {
        key: review
        for key, review in tables.reviews.items()
        if review["rating"] is not None
    }


def held_out(rows):
    test_rows = [row for row in rows if row["is_test"]]
    assert 0.15 <= len(test_rows) / len(rows) <= 0.25
    return test_rows, [row for row in rows if not row["is_test"]]


def assert_depends_only_on_terms(rows, documents, key_col, prediction_col):
    assert sorted(row[key_col] for row in rows) == sorted(documents)
    seen = {}
    for row in rows:
        terms = tuple(documents[row[key_col]]["terms"])
        assert seen.setdefault(terms, row[prediction_col]) == row[prediction_col]


class TestSentiment:

    def test_handles_single_class_training_data(self, spark, text, tmp_path):
        rows = [(review_id, 5.0, f"fine {review_id}") for review_id in range(20)]
        reviews = spark.createDataFrame(
            rows, "review_id long, rating double, review string"
        )
        predictions = train_sentiment(reviews, text, str(tmp_path)).read("predictions")
        assert [row.p_positive for row in predictions.collect()] == [1.0] * 20
        assert fit_term_weights(labelled_texts(reviews), text).isEmpty()


class TestAttribution:

    def test_can_predict_author_not_ranked_first_for_any_term(self, spark, text):
        single_term_posts = [
            (f"{word}{n}", word) for word in ("alpha", "beta") for n in range(12)
        ]
        rows = [*single_term_posts * 101, *[("z", "alpha beta")] * 100]
        model = AuthorModel.fit(
            spark.createDataFrame(rows, "handle string, text string"), text
        )
        test_df = spark.createDataFrame(
            enumerate(["alpha beta", "beta", "new"]), ["post_id", "text"]
        )
        assert_same_rows(
            model.predict(test_df).drop("text"), [(0, "z"), (1, "beta0"), (2, "alpha0")]
        )

    def test_pruning_does_not_change_predictions(self, spark, odd):
        folder = DataFolder(spark, odd.folder)
        posts = folder.posts.dropna(subset=["handle", "text"])
        model = AuthorModel.fit(posts, folder.post_text)
        votes = defaultdict(Counter)
        for term, handle, vote in model.votes.collect():
            votes[term][handle] = vote
        for row in model.predict(posts, depth=1).collect():
            scores = sum(
                map(votes.get, set(odd.tables.posts[row.post_id]["terms"])), Counter()
            )
            ranked = sorted(
                scores, key=lambda handle: (-round(scores[handle], 9), handle)
            )
            assert row.predicted_handle == [*ranked, model.busiest][0]

    def test_held_out_authors_are_excluded_from_training_but_reported(
        self, planted_posts, text, tmp_path
    ):
        handle = when(fold("post_id") == 0, "unseen").otherwise(col("handle"))
        results = train_attribution(
            planted_posts.withColumn("handle", handle), text, str(tmp_path)
        )
        predictions = results.read("predictions")
        assert predictions.where("predicted_handle = 'unseen'").isEmpty()
        n_test = predictions.where("is_test").count()
        assert_same_rows(
            results.read("metrics"), [("unseen", n_test, 0.0), (None, n_test, 0.0)]
        )


class TestPhraseLength:

    def test_scores_match_separate_fit_per_fold(self, spark, odd):
        folder = DataFolder(spark, odd.folder)
        reviews = get_labelled_reviews(odd.tables)
        deduplicated_df = labelled_texts(folder.reviews).distinct()
        rows = score_out_of_fold(deduplicated_df, folder.review_text, [2]).collect()
        bigrams = {
            key: set(phrases(review["terms"], 2)) for key, review in reviews.items()
        }
        assert len(rows) == len(reviews)
        for row in rows:
            train_rows = [other for other in rows if other.fold != row.fold]
            labels = Counter(other.is_positive for other in train_rows)
            counts = Counter(
                (p, r.is_positive) for r in train_rows for p in bigrams[r.review_id]
            )
            vocabulary = {p for p, _ in counts}
            totals = {
                label: sum(counts[p, label] + 1 for p in vocabulary) for label in labels
            }
            expected = math.log((labels[True] + 1) / (labels[False] + 1)) + sum(
                math.log((counts[p, True] + 1) / totals[True])
                - math.log((counts[p, False] + 1) / totals[False])
                for p in bigrams[row.review_id] & vocabulary
            )
            assert row.log_odds == pytest.approx(expected)


class TestTermWeights:
    @staticmethod
    def assert_optimal(rows, tables):
        reviews = get_labelled_reviews(tables)
        doc_freqs = Counter(
            term for review in reviews.values() for term in set(review["terms"]) if term
        )
        vocabulary = {term: n for term, n in doc_freqs.items() if n >= 5}
        assert {row["term"]: row["n_reviews"] for row in rows} == vocabulary
        [intercept] = {row["intercept"] for row in rows}

        features = {
            k: {t: 1.0 for t in r["terms"] if t in vocabulary}
            for k, r in reviews.items()
        }
        matrix = SparseMatrix(features)
        signs = np.array(
            [1 if review["rating"] >= 4 else -1 for review in reviews.values()]
        )

        def objective(weights, bias):
            margins = signs * (matrix.times(weights) + bias)
            return np.logaddexp(0, -margins).mean() + 0.005 * weights @ weights

        ref_weights = np.zeros(len(vocabulary))
        ref_bias = 0.0
        for _ in range(1500):
            logit_grads = (
                -signs
                / (1 + np.exp(signs * (matrix.times(ref_weights) + ref_bias)))
                / len(signs)
            )
            ref_weights -= matrix.transposed_times(logit_grads) + 0.01 * ref_weights
            ref_bias -= logit_grads.sum()
        weights_by_term = {row["term"]: row["weight"] for row in rows}
        weights = np.array([weights_by_term[term] for term in matrix.terms])
        assert objective(weights, intercept) == pytest.approx(
            objective(ref_weights, ref_bias), rel=5e-4
        )

        logit_grads = (
            -signs
            / (1 + np.exp(signs * (matrix.times(weights) + intercept)))
            / len(signs)
        )
        gradient = matrix.transposed_times(logit_grads) + 0.01 * weights
        assert gradient @ gradient / 0.02 <= 5e-4 * 0.005 * weights @ weights

    def test_fits_terms_beyond_max_joint_terms(self, spark, sample):
        folder = DataFolder(spark, sample.folder)
        deduplicated_df = labelled_texts(folder.reviews).distinct()
        weights = fit_term_weights(
            deduplicated_df, folder.review_text, max_joint_terms=1200
        )
        self.assert_optimal(weights.toArrow().to_pylist(), sample.tables)


class TestTopics:

    def test_recovers_synthetic_topics_and_their_authors(self, planted_posts, text):
        topics = fit_topics(planted_posts, text, n_topics=6)
        rows = topics.common_ground().collect()
        assert {row.handle for row in rows} == {"a1", "a2", "b1", "b2", "c1", "c2"}
        for row in rows:
            assert {word[0] for word in row.leading_words.split()} == {
                row.handle[0],
                row.ally[0],
            }
            assert row.handle[0] == row.ally[0]
            assert row.agreement > 0.8
        refitted = fit_topics(planted_posts.repartition(3), text, n_topics=6)
        assert_same_rows(refitted.per_post(), topics.per_post(), tolerance=1e-6)

    def test_recovers_topic_with_only_rare_words(self, spark, text):
        rng = random.Random(0)
        common_word_ids = [rng.sample(range(5000), 200) for _ in range(1500)]
        texts = [
            " ".join(f"common{n}" for n in word_ids) for word_ids in common_word_ids
        ]
        texts += [
            " ".join(f"rare{n}" for n in rng.sample(range(400), 200)) for _ in range(30)
        ]
        word_counts = Counter(word for line in texts for word in line.split())
        assert not any(
            word.startswith("rare") for word, _ in word_counts.most_common(4096)
        )
        posts = spark.createDataFrame(enumerate(texts), ["post_id", "text"])
        posts = posts.withColumn("handle", lit("someone"))
        rare_post_topics = (
            fit_topics(posts, text, n_topics=6)
            .per_post()
            .where("post_id >= 1500 AND share > 0.9")
        )
        assert [
            row["count"] for row in rare_post_topics.groupBy("topic").count().collect()
        ] == [30]


def test_binary_metrics_match_brute_force(spark):
    rng = random.Random(0)
    labels = [rng.random() < 0.7 for _ in range(500)]
    scores = [round(rng.gauss(label, 1), 1) for label in labels]
    rows = [("both", *row) for row in zip(scores, labels)] + [("one", math.inf, True)]
    scored_df = spark.createDataFrame(
        rows, "labels string, log_odds double, is_positive boolean"
    )
    two_class, one_class = (
        compute_binary_metrics(scored_df, ["labels"]).orderBy("labels").collect()
    )
    confusion = Counter((score >= 0, label) for score, label in zip(scores, labels))
    assert two_class.auc == pytest.approx(roc_auc(scores, labels))
    assert (two_class.true_positives, two_class.false_positives) == (
        confusion[1, 1],
        confusion[1, 0],
    )
    assert (two_class.true_negatives, two_class.false_negatives) == (
        confusion[0, 0],
        confusion[0, 1],
    )
    assert (one_class.auc, one_class.accuracy) == (None, 1.0)


def test_training_split_is_never_empty(spark):
    all_in_test_fold = spark.range(30).where(fold("id") == 0)
    assert {
        row.is_test for row in assign_test_split(all_in_test_fold, "id").collect()
    } == {False}
