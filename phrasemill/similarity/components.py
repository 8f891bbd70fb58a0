"""Find the connected components of the similarity graph without scoring every similar pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from phrasemill.operators.graph import connected_components
from phrasemill.operators.joins import join_dimension
from phrasemill.similarity.buckets import PAIR, Buckets
from phrasemill.similarity.join import filter_similar_pairs
from phrasemill.similarity.outlines import may_reach
from phrasemill.similarity.prefixes import ExactSearch
from phrasemill.workspace import materialize, materialize_as_table


def find_similarity_components(
    vectors: DataFrame, min_cosine: float, search: ExactSearch = ExactSearch()
) -> DataFrame:
    """Return the exact ``component`` of each ``vector_id``. Terms must be sorted rarest first.

    A few edges per vector are enough to connect a cluster of near-duplicates. Oversized buckets
    are therefore first paired within small random groups, then exhaustively only for vectors
    that remain in different components.
    """
    vectors = materialize(vectors)
    buckets = search.buckets(vectors, min_cosine, lit(0))
    condition = may_reach(min_cosine)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return filter_similar_pairs(
            materialize_as_table(pairs), vectors, min_cosine
        ).select(*PAIR)

    def label_components(edges: DataFrame) -> DataFrame:
        components = connected_components(edges).toDF("vector_id", "component")
        labelled = vectors.select("vector_id").join(components, "vector_id", "left")
        return labelled.withColumn("component", coalesce("component", "vector_id"))

    if buckets.crowded is None:
        return label_components(verify_pairs(buckets.candidates(min_cosine, lit(True))))
    likely_pairs = buckets.likely.select(*PAIR).distinct()
    edges = materialize(
        verify_pairs(
            likely_pairs.union(buckets.thinned(group_size=8, deals=2).pairs(condition))
        )
    )
    return label_components(
        edges.union(
            verify_pairs(
                _cross_component_pairs(buckets, label_components(edges), condition)
            )
        )
    )


def _cross_component_pairs(
    buckets: Buckets, labels: DataFrame, condition: Column
) -> DataFrame:
    """Return the pairs in oversized buckets that span two components.

    At least one vector of such a pair is outside the bucket's largest component, so that component
    never needs a self-join.
    """
    postings = join_dimension(buckets.postings, buckets.crowded, "bucket", "semi")
    postings = materialize(join_dimension(postings, labels, "vector_id"))
    sizes = postings.groupBy("bucket", "component").count().groupBy("bucket")
    largest = sizes.agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    outside_largest = materialize(
        join_dimension(postings, largest, ["bucket", "component"], "anti")
    )
    oversized_buckets = Buckets(postings, buckets.crowded, buckets.tile_side)
    is_cross_component = col("component_a") != col("component_b")
    return Buckets.of(outside_largest, buckets.tile_side).pairs_with(
        oversized_buckets, is_cross_component & condition
    )
