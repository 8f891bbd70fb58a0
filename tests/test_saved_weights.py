"""Block-wise weighting with a saved IDF matches the join-based result without exploding terms."""

import random
from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from phrasemill.similarity import Corpus, weighing
from phrasemill.workspace import materialize_as_table
from tests.compare import assert_same_rows
from tests.costs import measured


def test_saved_idf_vectorizes_new_documents_without_exploding_terms(spark, monkeypatch):
    monkeypatch.setattr(weighing, "_BLOCK_ENTRIES", 3000)
    rng = random.Random(0)

    def make_corpus(teams, words):
        rows = [
            (key, rng.choice(teams), rng.sample(words, key % 40)) for key in range(1000)
        ]
        documents = spark.createDataFrame(
            rows, "key long, team string, words array<long>"
        )
        return Corpus.from_terms(documents, "key", col("words"), "team")

    training_corpus = make_corpus(["big"] * 30 + ["small", "gone", None], range(50))
    new_corpus = make_corpus(["big"] * 30 + ["small", "new", None], range(10, 60))
    idf = replace(training_corpus.fit_idf(), fitted_on=None)
    rarity = weighing.compute_rarity_grades(idf.frequencies)
    with measured(spark) as metrics:
        vectors = materialize_as_table(
            weighing.vectorize_with_idf(new_corpus.documents, idf, rarity)
        )
    vector_ids = new_corpus.documents.groupBy("content").agg(
        F.min("id").alias("vector_id")
    )
    entry_columns = ["vector_id", explode("weights")]
    actual = vectors.join(vector_ids, "content").select(*entry_columns)
    assert_same_rows(actual, new_corpus.vectors(idf).select(*entry_columns))
    assert metrics["rows"] < actual.count() / 2
