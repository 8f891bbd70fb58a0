"""A persistent index for finding the closest archived match of each new document."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from phrasemill.functions.measures import round_score
from phrasemill.operators.joins import join_dimension
from phrasemill.operators.ranking import top_k
from phrasemill.operators.tfidf import IdfModel
from phrasemill.similarity.buckets import Buckets, to_postings
from phrasemill.similarity.corpus import Corpus
from phrasemill.similarity.join import MIN_COSINE, scored
from phrasemill.similarity.outlines import may_reach
from phrasemill.similarity.prefixes import assign_prefix_buckets
from phrasemill.sources.store import TableStore
from phrasemill.workspace import materialize


class SimilarityIndex:
    """An archive's IDF model, distinct vectors and prefix postings, persisted as tables.

    Lookups are exact. They read only the shards containing the terms and vectors that the query
    documents need, and shuffle only those rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)
        self.min_cosine = self.store.read("settings").first().min_cosine

    @staticmethod
    def build(archive: Corpus, path: str, min_cosine: float = MIN_COSINE) -> None:
        """Fit a global IDF model on the archive and publish the index at ``path``."""
        idf = archive.fit_idf(per_group=False)
        idf = replace(idf, frequencies=materialize(idf.frequencies))
        vectors = materialize(archive.vectors(idf))
        duplicates = materialize(
            archive.members().where("id <> vector_id").select("id", "vector_id")
        )
        second_ids = duplicates.groupBy("vector_id").agg(F.min("id").alias("second_id"))
        TableStore(vectors.sparkSession, path).replace(
            {
                "settings": idf.sizes.withColumn("min_cosine", lit(min_cosine)),
                "frequencies": idf.frequencies,
                "vectors": vectors.join(second_ids, "vector_id", "left"),
                "postings": to_postings(
                    assign_prefix_buckets(vectors, min_cosine, lit(0))
                ),
                "copies": duplicates,
            },
            keys={
                "frequencies": ["term"],
                "vectors": ["vector_id"],
                "postings": ["bucket"],
                "copies": ["id"],
            },
        )

    def closest(self, queries: Corpus, own_id: str) -> DataFrame:
        """Return ``id``, ``own_id``, ``match_id, score, n_matches`` for each document with a match.

        ``own_id`` is a pass-through column identifying an archived document to exclude, so that an
        updated document does not match its previous version. Ties are broken by the smaller id.
        """
        links = materialize(self._links(queries))
        # At most one archived document is excluded, so the result is always among the top two.
        match_id = explode(array_compact(array("match_vector", "second_id")))
        by_score = [desc("score"), "match_id"]
        top_two = top_k(
            links.withColumn("match_id", match_id), ["vector_id"], by_score, 2
        )
        ranked_matches = sort_array(
            collect_list(struct("rank", "match_id", "score"))
        ).alias("best")
        match_counts = links.groupBy("vector_id").agg(
            F.sum("copies").alias("n_matches")
        )
        vector_matches = (
            top_two.groupBy("vector_id")
            .agg(ranked_matches)
            .join(match_counts, "vector_id")
        )
        matched = materialize(
            join_dimension(queries.members(), vector_matches, "vector_id")
        )

        duplicates = self.store.read_for(
            "copies", matched.select(col(own_id).alias("id")), ["id"]
        )
        with_own_vector = join_dimension(
            matched, duplicates.toDF(own_id, "match_vector"), own_id, "left"
        )
        with_own_vector = with_own_vector.withColumn(
            "match_vector", coalesce("match_vector", own_id)
        )
        link_flags = links.select("vector_id", "match_vector", lit(1).alias("n_own"))
        flagged = join_dimension(
            with_own_vector, link_flags, ["vector_id", "match_vector"], "left"
        )
        best_match = F.slice(
            F.filter("best", lambda match: match.match_id != col(own_id)), 1, 1
        )
        n_matches = (col("n_matches") - zeroifnull("n_own")).alias("n_matches")
        return flagged.select("id", own_id, inline(best_match), n_matches).drop("rank")

    def _links(self, queries: Corpus) -> DataFrame:
        terms = queries.documents.select(explode("bag.term").alias("term"))
        idf = IdfModel(
            frequencies=self.store.read_for("frequencies", terms, ["term"]),
            sizes=self.store.read("settings").select("n_docs"),
        )
        vectors = materialize(queries.vectors(idf))
        probes = to_postings(assign_prefix_buckets(vectors, self.min_cosine, lit(0)))
        index_buckets = Buckets.of(self.store.read_for("postings", probes, ["bucket"]))
        candidates = materialize(
            Buckets.of(probes).pairs_with(index_buckets, may_reach(self.min_cosine))
        )

        candidate_ids = candidates.select(col("vector_id_b").alias("vector_id"))
        archived_vectors = self.store.read_for("vectors", candidate_ids, ["vector_id"])
        links = scored(candidates, vectors, archived_vectors).select(
            col("vector_id_a").alias("vector_id"),
            col("vector_id_b").alias("match_vector"),
            col("second_id_b").alias("second_id"),
            col("copies_b").alias("copies"),
            round_score("score").alias("score"),
        )
        return links.where(col("score") >= self.min_cosine)
