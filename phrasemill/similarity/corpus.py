"""Prepare documents for similarity joins, deduplicating identical documents into one vector."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    first,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from phrasemill.functions.expressions import ColumnOrName
from phrasemill.functions.vectors import vector_as_bag
from phrasemill.operators.joins import join_dimension
from phrasemill.operators.tfidf import IdfModel, to_bag_of_words
from phrasemill.similarity.weighing import fit_tfidf_vectors
from phrasemill.workspace import materialize


@dataclass(frozen=True)
class Corpus:
    """Materialized ``documents``, each with a unique ``id``, a ``group`` and a ``bag`` of words.

    Documents in the same group with equal bags are *duplicates*. They share a vector, whose
    ``vector_id`` is the smallest of their ids.
    """

    documents: DataFrame
    is_grouped: bool

    @classmethod
    def from_terms(
        cls,
        df: DataFrame,
        id_column: str,
        terms: Column,
        group_column: str | None = None,
        carry: Sequence[ColumnOrName] = (),
        n_buckets: int | None = None,
    ) -> Corpus:
        """Build a corpus with one document per row. ``carry`` columns pass through to ``members``."""
        bags = to_bag_of_words(
            df,
            terms,
            [*_id_and_group_columns(id_column, group_column), *carry],
            n_buckets,
        )
        return cls._from_bags(bags, group_column)

    @classmethod
    def from_vectors(
        cls,
        df: DataFrame,
        id_column: str,
        vector_column: str,
        group_column: str | None = None,
    ) -> Corpus:
        """Build a corpus from Spark ML vectors. Materialize ``df`` first, as it is read repeatedly."""
        bags = df.select(
            *_id_and_group_columns(id_column, group_column),
            vector_as_bag(vector_column).alias("bag"),
        )
        return cls(_with_content(bags), group_column is not None)

    @classmethod
    def from_entries(
        cls, entries: DataFrame, id_column: str, group_column: str | None = None
    ) -> Corpus:
        """Build a corpus from long-format vectors, with one ``(term, weight)`` row per id and term."""
        entry = struct("term", col("weight").cast("double").alias("count"))
        bag = sort_array(collect_list(entry)).alias("bag")
        return cls._from_bags(
            entries.groupBy(*_id_and_group_columns(id_column, group_column)).agg(bag),
            group_column,
        )

    @classmethod
    def _from_bags(cls, bags: DataFrame, group_column: str | None) -> Corpus:
        return cls(materialize(_with_content(bags)), group_column is not None)

    def members(self) -> DataFrame:
        """Return each document without its bag, adding its ``vector_id`` and ``copies`` count."""
        vector_ids = self.documents.groupBy("content").agg(*_vector_id_aggregates())
        return join_dimension(self.documents.drop("bag"), vector_ids, "content").drop(
            "content"
        )

    def distinct_bags(self) -> DataFrame:
        """Return one row per vector: ``vector_id, group, copies, bag``."""
        return self.documents.groupBy("group", "bag").agg(*_vector_id_aggregates())

    def fit_idf(self, per_group: bool = True) -> IdfModel:
        """Fit an IDF model, counting duplicates towards the document frequencies."""
        return IdfModel.fit(
            self.documents, ["group"] if per_group and self.is_grouped else []
        )

    def vectors(self, idf: IdfModel | None, rarest_first: bool = False) -> DataFrame:
        """Return the distinct unit vectors, weighted by ``idf`` or by raw bag values if it is None.

        The columns are ``vector_id, group, copies`` and the map ``weights``. Zero weights are
        retained, but all-zero vectors are dropped.

        With ``rarest_first``, all vectors use one global term order, from rare to common.
        Otherwise that order is only guaranteed among vectors that share an IDF.
        """
        if idf is not None and idf.fitted_on is self.documents:
            return fit_tfidf_vectors(self.documents, bool(idf.by), rarest_first)
        bags = self.distinct_bags()
        if idf is None and not rarest_first:
            norm = sqrt(aggregate("bag.count", lit(0.0), lambda acc, x: acc + x * x))
            return _normalize_vectors(
                bags.withColumn("length", norm), "bag.term", "bag.count"
            )
        if idf is None:
            entries = bags.select("*", inline("bag").alias("term", "weight")).drop(
                "bag"
            )
            frequencies = self.fit_idf(per_group=False).frequencies
            return _to_unit_vectors(
                join_dimension(entries, frequencies, "term"), col("doc_freq")
            )
        if not (rarest_first and idf.by):
            return _to_unit_vectors(idf.weigh(bags), col("doc_freq"))
        global_frequencies = idf.frequencies.groupBy("term").agg(
            F.sum("doc_freq").alias("total_freq")
        )
        idf = replace(
            idf, frequencies=join_dimension(idf.frequencies, global_frequencies, "term")
        )
        return _to_unit_vectors(idf.weigh(bags), col("total_freq"))


def _to_unit_vectors(entries: DataFrame, sort_key: Column) -> DataFrame:
    """Aggregate ``(term, weight)`` rows into unit vectors, with terms ascending by ``sort_key``."""
    # A vector's entries are partitioned by term, so map-side aggregation would gain nothing.
    per_vector = entries.repartition("vector_id").groupBy("vector_id")
    aggregated = per_vector.agg(
        first("group").alias("group"),
        first("copies").alias("copies"),
        sort_array(collect_list(struct(sort_key, "term", "weight"))).alias("entries"),
        sqrt(F.sum(col("weight") * col("weight"))).alias("length"),
    )
    return _normalize_vectors(aggregated, "entries.term", "entries.weight")


def _normalize_vectors(
    vectors: DataFrame, terms_column: str, weights_column: str
) -> DataFrame:
    normalized = transform(weights_column, lambda weight: weight / col("length"))
    unit_vector = map_from_arrays(terms_column, normalized).alias("weights")
    return vectors.where("length > 0").select(
        "vector_id", "group", "copies", unit_vector
    )


def _with_content(bags: DataFrame) -> DataFrame:
    # Use two 64-bit hashes, because a single one would collide across billions of documents.
    hashes = (
        xxhash64(lit(salt), "group", "bag").alias(f"half{salt}") for salt in (0, 1)
    )
    return bags.withColumn("content", struct(*hashes))


def _id_and_group_columns(id_column: str, group_column: str | None) -> list[Column]:
    return [
        col(id_column).alias("id"),
        (col(group_column) if group_column else lit(0)).alias("group"),
    ]


def _vector_id_aggregates() -> list[Column]:
    return [F.min("id").alias("vector_id"), count("*").alias("copies")]
