"""Cosine similarity self-join and its result type."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from phrasemill.functions.expressions import ColumnOrName
from phrasemill.functions.measures import round_score
from phrasemill.functions.vectors import dot
from phrasemill.operators.joins import (
    join_dimension,
    prefilter_by_bitmap,
    canonicalize_pair,
    with_suffix,
)
from phrasemill.operators.tfidf import IdfModel
from phrasemill.session import task_count
from phrasemill.similarity.buckets import PAIR
from phrasemill.similarity.corpus import Corpus
from phrasemill.similarity.pair_tiles import compute_dot_products
from phrasemill.similarity.prefixes import ExactSearch
from phrasemill.similarity.search import Search
from phrasemill.workspace import materialize, materialize_as_table

MIN_COSINE = 0.75
LINK = (*PAIR, "copies_a", "copies_b")

# Duplicates are collected into chunks of about this many ids, with one row per pair of chunks.
_CHUNK_IDS = 256


class Scope(Enum):
    """Which pairs of documents a join considers."""

    ALL = "all"
    WITHIN_GROUPS = "within"
    ACROSS_GROUPS = "across"


@dataclass(frozen=True)
class Matches:
    """The similar pairs in a corpus, represented as ``links`` between its distinct ``vectors``.

    A link has a ``score`` and each endpoint's ``vector_id``, ``group``, ``copies`` and ``weights``,
    suffixed ``_a`` or ``_b``. It represents all document pairs between its two endpoints; a vector
    shared by several documents has a self-link. Counts, clusters and rankings operate directly on
    links, so their cost does not grow with the number of duplicates.

    ``candidates`` holds the ids of all pairs to score, and ``is_link`` filters them to links.
    """

    corpus: Corpus
    vectors: DataFrame
    candidates: DataFrame
    is_link: Column

    @cached_property
    def scores(self) -> DataFrame:
        """The links without their weights, which avoids copying the weights for each pair."""
        return _clamp_scores(compute_dot_products(self.candidates, self.vectors)).where(
            self.is_link
        )

    @property
    def links(self) -> DataFrame:
        """The links with the weights of both endpoints."""
        return _score_pairs(self.candidates, self.vectors).where(self.is_link)

    def pairs(self, *columns: ColumnOrName, from_weights: bool = False) -> DataFrame:
        """Return each matching document pair ``id_a < id_b`` with its link's ``columns`` and ``score``.

        Set ``from_weights`` if ``columns`` reference the weights.
        """
        links = self.links if from_weights else self.scores
        return expand_to_document_pairs(
            links.select(*LINK, *columns, "score"), self.corpus
        )

    def neighbours(self) -> DataFrame:
        """Return each link as a directed edge in both directions, with self-links only once.

        The columns are ``vector_id, group, copies, other_id, other_group, score`` and
        ``n_others``, the number of documents that each source document matches through the link.
        """
        is_self_link = col(PAIR[0]) == col(PAIR[1])

        def build_edge(src_suffix: str, dst_suffix: str) -> Column:
            return struct(
                *(
                    col(name + src_suffix).alias(name)
                    for name in ("vector_id", "group", "copies")
                ),
                col("vector_id" + dst_suffix).alias("other_id"),
                col("group" + dst_suffix).alias("other_group"),
                (col("copies" + dst_suffix) - is_self_link.cast("int")).alias(
                    "n_others"
                ),
                "score",
            )

        forward = build_edge("_a", "_b")
        reverse = build_edge("_b", "_a")
        edges = when(is_self_link, array(forward)).otherwise(array(forward, reverse))
        return self.scores.select(inline(edges))


def find_similar(
    corpus: Corpus,
    idf: IdfModel | None,
    min_cosine: float = MIN_COSINE,
    scope: Scope = Scope.ALL,
    search: Search = ExactSearch(),
    min_terms: int = 1,
    vectors: DataFrame | None = None,
) -> Matches:
    """Find document pairs whose ``idf``-weighted cosine similarity is at least ``min_cosine``.

    Documents with only zero weights, or with fewer than ``min_terms`` distinct terms, are never
    linked. An approximate ``search`` may miss links, but the scores it returns are exact.
    To avoid recomputing weights, pass the ``vectors`` of an earlier exact join over all documents
    with the same ``idf``.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}.")
    within_groups = scope is Scope.WITHIN_GROUPS
    if vectors is None:
        already_sorted = within_groups and idf is not None
        vectors = materialize(
            corpus.vectors(idf, search.needs_term_order and not already_sorted)
        )
    vectors = vectors.where(size("weights") >= min_terms)

    condition = (
        col("group_a") != col("group_b") if scope is Scope.ACROSS_GROUPS else lit(True)
    )
    blocking_key = col("group") if within_groups else lit(0)
    candidates = search.candidates(vectors, min_cosine, blocking_key, condition)
    if scope is not Scope.ACROSS_GROUPS:
        duplicated_vectors = vectors.where(col("copies") > 1)
        candidates = candidates.union(
            duplicated_vectors.select("vector_id", "vector_id")
        )
    is_link = round_score("score") >= min_cosine
    if within_groups:
        is_link &= col("group_a").eqNullSafe(col("group_b"))
    return Matches(corpus, vectors, materialize_as_table(candidates), is_link)


def filter_similar_pairs(
    pairs: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Score the materialized ``pairs`` and keep those with a cosine of at least ``min_cosine``.

    Vectors are prefiltered to avoid shuffling those that appear in no pair.
    """
    return _score_pairs(pairs, vectors).where(round_score("score") >= min_cosine)


def _score_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    sides = (
        prefilter_by_bitmap(vectors, pairs.select(col(id_column).alias("vector_id")))
        for id_column in PAIR
    )
    return scored(pairs, *sides)


def scored(
    pairs: DataFrame, left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join pairs of vector ids to their vectors and add the cosine as ``score``."""
    for vectors, suffix in ((left, "_a"), (right, "_b")):
        pairs = join_dimension(
            pairs, with_suffix(vectors, suffix), "vector_id" + suffix, how
        )
    # The explode blocks predicate pushdown, so filtering on score won't recompute the dot product.
    scored_pairs = pairs.withColumn(
        "score", explode(array(dot("weights_a", "weights_b")))
    )
    return _clamp_scores(scored_pairs)


def _clamp_scores(scored_pairs: DataFrame) -> DataFrame:
    return scored_pairs.withColumn(
        "score", when(col("score") > 1, 1.0).otherwise(col("score"))
    )


def document_pair_count() -> Column:
    """Return the number of document pairs that a link represents."""
    self_pair_count = expr("copies_a * (copies_a - 1) div 2")
    cross_pair_count = col("copies_a") * col("copies_b")
    return when(col(PAIR[0]) == col(PAIR[1]), self_pair_count).otherwise(
        cross_pair_count
    )


def expand_to_document_pairs(
    links: DataFrame, corpus: Corpus, chunk_ids: int = _CHUNK_IDS
) -> DataFrame:
    """Expand links to one row per document pair, replacing the ``LINK`` columns with ``id_a < id_b``.

    Use this only when the output must list individual pairs. Each vector's duplicates are split
    into chunks, and chunk pairs are repartitioned across tasks before they are exploded.
    A link between two vectors without duplicates is already a document pair and is not shuffled.
    """
    passthrough_columns = [name for name in links.columns if name not in LINK]
    links = materialize_as_table(links)
    is_one_to_one = (col("copies_a") == 1) & (col("copies_b") == 1)
    one_to_one_pairs = links.where(is_one_to_one).withColumns(
        {"id_a": col(PAIR[0]), "id_b": col(PAIR[1])}
    )
    links = links.where(~is_one_to_one)

    def count_chunks(copies_column: str) -> Column:
        return ceil(col(copies_column) / chunk_ids).cast("int")

    duplicates = corpus.members().where(col("copies") > 1)
    chunk = pmod(F.hash("id"), count_chunks("copies")).alias("chunk")
    chunks = duplicates.groupBy("vector_id", chunk).agg(collect_list("id").alias("ids"))

    for suffix in ("_a", "_b"):
        chunk_index = explode(sequence(lit(0), count_chunks("copies" + suffix) - 1))
        keys = ["vector_id" + suffix, "chunk" + suffix]
        links = join_dimension(
            links.withColumn(keys[1], chunk_index),
            with_suffix(chunks, suffix),
            keys,
            "left",
        )
    links = links.repartition(
        task_count(links.sparkSession), *PAIR, "chunk_a", "chunk_b"
    )

    for suffix in ("_a", "_b"):
        is_singleton = col("copies" + suffix) == 1
        ids = when(is_singleton, array("vector_id" + suffix)).otherwise(
            col("ids" + suffix)
        )
        links = links.withColumn("id" + suffix, explode(ids))
    is_unique_pair = (col(PAIR[0]) != col(PAIR[1])) | (col("id_a") < col("id_b"))
    pairs = links.select(*one_to_one_pairs.columns).union(one_to_one_pairs)
    return pairs.where(is_unique_pair).select(
        *canonicalize_pair("id_a", "id_b"), *passthrough_columns
    )
