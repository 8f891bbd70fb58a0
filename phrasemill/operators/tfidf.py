"""TF-IDF with a DataFrame-backed model that fits any number of groups and terms at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
)

from phrasemill.functions.expressions import ColumnOrName
from phrasemill.functions.vectors import (
    bag_of_words,
    inverse_document_frequency,
    vector_as_bag,
    unpack_vector,
)
from phrasemill.operators.joins import broadcast_if_small, join_dimension
from phrasemill.sources.store import TableStore

HASH_BUCKETS = 1 << 18


def hashing_tf(
    df: DataFrame, terms: Column, output_col: str, n_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Add ``output_col``, a sparse vector that counts ``terms`` by their MurmurHash3 bucket.

    A null ``terms`` array produces an empty vector.
    """
    hasher = HashingTF(inputCol="_terms", outputCol=output_col, numFeatures=n_buckets)
    return hasher.transform(df.withColumn("_terms", coalesce(terms, array()))).drop(
        "_terms"
    )


def explode_vector_entries(
    df: DataFrame, vector_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode a column of Spark ML vectors into one ``(bucket, weight)`` row per stored entry."""
    indices, values = unpack_vector(vector_col)
    entries = arrays_zip(indices, values)
    return df.select(*keep_cols, inline(entries).alias("bucket", "weight"))


def to_bag_of_words(
    df: DataFrame,
    terms: Column,
    keep_cols: Sequence[ColumnOrName],
    n_buckets: int | None = None,
) -> DataFrame:
    """Select ``keep_cols`` and a ``bag`` of term counts, hashed into ``n_buckets`` if given."""
    if n_buckets is None:
        return df.select(*keep_cols, bag_of_words(terms).alias("bag"))
    hashed = hashing_tf(df, terms, "_counts", n_buckets)
    return hashed.select(*keep_cols, vector_as_bag("_counts", "int").alias("bag"))


@dataclass(frozen=True)
class IdfModel:
    """Document frequencies, fitted separately within each ``by`` group or over all documents.

    ``frequencies`` has the columns ``*by, term, doc_freq`` and ``sizes`` has ``*by, n_docs``.
    ``fitted_on`` holds the training documents after ``fit``, and is ``None`` after ``load``.
    """

    frequencies: DataFrame
    sizes: DataFrame
    by: tuple[str, ...] = ()
    fitted_on: DataFrame | None = None

    @classmethod
    def fit(cls, bags: DataFrame, by: Sequence[str] = ()) -> IdfModel:
        """Fit on one row per document. Documents without terms count towards ``n_docs``."""
        doc_terms = bags.select(*by, explode("bag.term").alias("term"))
        return cls(
            frequencies=doc_terms.groupBy(*by, "term").agg(
                count("*").alias("doc_freq")
            ),
            sizes=bags.groupBy(*by).agg(count("*").alias("n_docs")),
            by=tuple(by),
            fitted_on=bags,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IdfModel:
        """Load the latest model saved at ``path``."""
        store = TableStore(spark, path)
        sizes = store.read("sizes")
        return cls(
            store.read("frequencies"), sizes, tuple(sizes.drop("n_docs").columns)
        )

    def save(self, path: str) -> None:
        """Write both tables to ``path`` in a single commit."""
        store = TableStore(self.sizes.sparkSession, path)
        store.replace({"frequencies": self.frequencies, "sizes": self.sizes})

    def table(self) -> DataFrame:
        """Return the fitted values with the columns ``*by, term, doc_freq, n_docs, idf``."""
        idf = inverse_document_frequency("n_docs", "doc_freq")
        return self._with_sizes(self.frequencies).withColumn("idf", idf)

    def weigh(self, bags: DataFrame) -> DataFrame:
        """Explode each ``bag`` into one row per ``term``, with ``doc_freq`` and TF-IDF ``weight``.

        The weight is the term count times the IDF. Unseen terms have a document frequency of 0.
        Unseen groups have a document count of 0, so all of their weights are zero.
        """
        term_counts = self._with_sizes(bags).select("*", inline("bag")).drop("bag")
        joined = join_dimension(
            term_counts, self.frequencies, [*self.by, "term"], "left"
        )
        weight = col("count") * inverse_document_frequency("n_docs", "doc_freq")
        weighted = joined.fillna(0, ["n_docs", "doc_freq"]).withColumn("weight", weight)
        return weighted.drop("n_docs", "count")

    def _with_sizes(self, df: DataFrame) -> DataFrame:
        if self.by:
            return join_dimension(df, broadcast_if_small(self.sizes), self.by, "left")
        return df.withColumn("n_docs", self.sizes.scalar())
