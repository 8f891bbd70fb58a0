"""Only links between vectors with duplicates are repartitioned for expansion into pairs."""

from pyspark.sql.functions import array, col

from phrasemill.similarity import Corpus
from phrasemill.similarity.join import LINK, expand_to_document_pairs
from tests.compare import assert_same_rows
from tests.costs import measured


def test_links_without_duplicates_expand_without_shuffle(spark):
    corpus = Corpus.from_terms(spark.range(101), "id", array(col("id") % 100))
    pairs = [(a, b) for b in range(100) for a in range(b)]
    links = spark.createDataFrame(
        [(a, b, 1 if a else 2, 1, a * b) for a, b in pairs], [*LINK, "n"]
    )
    expected = [(a, b, a * b) for a, b in pairs] + [(b, 100, 0) for b in range(1, 100)]
    with measured(spark) as metrics:
        assert_same_rows(expand_to_document_pairs(links, corpus), expected)
    assert metrics["rows"] < len(pairs) / 2
